"""Readers and writers for raw CSV folders, snapshot runs and catalog tables.

This package never deletes or overwrites files. Every write goes to a new folder. Unused folders are
only listed; cleanup is left to the storage owner.
"""
