"""Dataset and table definitions, with their paths relative to the data lake root."""

from __future__ import annotations

from dataclasses import dataclass

# Folder names of the raw datasets.
TRIP_LOG = "mapa_controle_operacional"
COMPANY_LIST = "empresa_operadora"
CAUSE_LIST = "codigo_interrupcao_viagem"
DAY_TYPE_LIST = "tipo_dia"
DATASETS = (CAUSE_LIST, COMPANY_LIST, TRIP_LOG, DAY_TYPE_LIST)

# Audit columns that hold the run timestamp.
BRONZE_TIMESTAMP_COLUMN = "processing_timestamp"
GOLD_TIMESTAMP_COLUMN = "_data_processamento"


@dataclass(frozen=True)
class Table:
    """A table's catalog name, its folder relative to the lake's root, and its partition column."""

    name: str
    folder: str
    partition_by: str | None = None

    @property
    def short_name(self) -> str:
        """The table name without the database qualifier."""
        return self.name.rpartition(".")[2]


def _silver_table(name: str, partition_by: str | None = None) -> Table:
    return Table(f"silver_mobilidade.{name}", f"silver/mobilidade/{name}", partition_by)


def _gold_table(name: str, partition_by: str | None = None) -> Table:
    return Table(f"gold_mobilidade.{name}", f"gold/{name}", partition_by)


# Published by every refresh.
SILVER_TRIPS = _silver_table("mapa_controle_operacional")
SILVER_COMPANIES = _silver_table("empresa_operadora")
SILVER_CAUSES = _silver_table("interrupcao_viagem")
SILVER_DAY_TYPES = _silver_table("tipo_dia")
DIM_DATE = Table("gold_comum.dim_data", "gold/mobilidade/dim_data")
DIM_COMPANY = _gold_table("dim_empresa")
FACT_TRIPS = _gold_table("fato_viagem", "sk_data")

# Published on demand.
ACCEPTED_TRIPS = _silver_table("viagem_aceita")
QUARANTINED_TRIPS = _silver_table("viagem_quarentena")
TRIP_HISTORY = _silver_table("viagem_historico", "sk_data")
REJECTED_RECORDS = _silver_table("viagem_rejeitada")
DIM_COMPANY_HISTORY = _gold_table("dim_empresa_historico")
DIM_LINE = _gold_table("dim_linha")
FACT_TRIP_DETAILS = _gold_table("fato_viagem_detalhe", "sk_data")
VEHICLE_SKETCHES = _gold_table("frota_dia_resumo")

# Maintained by streaming queries.
LANDED_TRIPS = _silver_table("viagem_recebida")
LATE_TRIPS = _silver_table("viagem_atrasada")
DAY_LEDGER = _silver_table("dia_apuracao")
CLOSED_DAYS = _gold_table("dia_fechado")
LINE_ALERTS = _gold_table("linha_alerta")

# Streaming queries append changes to these tables, so a key may have multiple rows until compaction.
# Each stream has a companion reader that merges them into one row per key.
CURRENT_TRIPS = _silver_table("viagem_vigente", "sk_data")
COMPANY_DAYS = _gold_table("empresa_dia", "month")
LINE_HOURS = _gold_table("linha_hora", "week")
VEHICLE_STATUS = _gold_table("veiculo_situacao")

TABLES = tuple(table for table in list(globals().values()) if isinstance(table, Table))
