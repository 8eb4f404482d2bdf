"""Generate a small synthetic export with deliberately dirty data.

Values are sampled from short edge-case lists, so ties, duplicates, nulls and near matches are common.
"""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import NOW
from tripmart import layout
from tripmart.functions import trip

MONDAYS = [
    f"{day}/2025"
    for day in "07/07 14/07 21/07 28/07 04/08 11/08 18/08 25/08 01/09".split()
]
DAYS = [*MONDAYS, "31/07/2025", "01/08/2025", "31/08/2025", "02/09/2025", "29/02/2024"]
EDGE_CASE_DAYS = [
    *(None, "", "31/02/2025", "1/2/2025", "2025-02-01", "01/01/0000", "07/07/2025\n"),
    *(
        "31/12/1969",
        "10/10/1582",
        "05/03/0025",
        "01/01/2000",
        "31/12/2040",
        "01/01/2041",
    ),
    *("04/11/2018", "\u0660\u0661/\u0660\u0661/\u0662\u0660\u0662\u0665"),
]
TIMES = [
    "00:00",
    "00:30",
    "06:00",
    "06:30",
    "07:00",
    "07:30",
    "08:31",
    "09:31",
    "23:30",
    "23:59",
]
EDGE_CASE_TIMES = [None, "24:10", "7:05", "07:05:00", "07:60", " 07:00"]
CODES = ["1", "2", "7", "10", "12", "99", "-1", "0", "2147483647"]
EDGE_CASE_CODES = [
    None,
    "",
    "07",
    " 7\t",
    "+7",
    "7.9",
    "7.",
    "-0",
    ".5",
    "1e3",
    "2147483648",
    "UNKNOWN",
]
NAMES = [
    None,
    "",
    " ",
    "Alfa",
    " ALFA ",
    "Beta",
    "Ágil",
    "A\u0301gil",
    "Ａ",
    "\U0001f68c",
]
LINES = [
    None,
    "",
    "  ",
    "010A",
    "010a",
    "010A ",
    "7",
    "UNKNOWN",
    "Circular Norte 1",
    "\U0001f68c",
]
RUN_IDS = [
    *("2025-07-10T00-00-00Z", "2025-08-01T06-00-00Z", "2025-08-01T23-59-59Z"),
    *("2025-08-20T01-00-00Z", "2026-02-17T11-59-59Z", "2026-02-17T12-00-00Z"),
    "2027-01-01T00-00-00Z",
]
INVALID_RUN_IDS = [
    "tmp",
    "2026-13-40T00-00-00Z",
    "2028-01-01T24-00-00Z",
    "2028-01-01T00-00-00Z_copy",
]
HEADER = ";".join(name.replace("_", " ").title() for name in trip.COLUMNS)

_TYPES = {
    "line_no": pa.int64(),
    "size_bytes": pa.int64(),
    "sk_empresa": pa.int64(),
    layout.BRONZE_TIMESTAMP_COLUMN: pa.timestamp("us", "UTC"),
    layout.GOLD_TIMESTAMP_COLUMN: pa.timestamp("us", "UTC"),
}


def write_export(
    output_dir: Path, seed: int = 0, empty_tables: tuple[str, ...] = ()
) -> Path:
    """Write the export as Parquet files; ``empty_tables`` keep their schema but have no rows."""
    for name, (columns, rows) in _ExportGenerator(seed).tables().items():
        schema = pa.schema(
            [(column, _TYPES.get(column, pa.string())) for column in columns]
        )
        records = (
            [] if name in empty_tables else [dict(zip(columns, row)) for row in rows]
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return output_dir


class _ExportGenerator(random.Random):
    def tables(self) -> dict[str, tuple[list[str], list[tuple]]]:
        lookup_cols = ["tipo_de_dia", "descricao"]
        cause_cols = [
            "codigo_evento",
            "descricao",
            "codigo_viagem",
            layout.BRONZE_TIMESTAMP_COLUMN,
        ]
        dim_cols = [
            "sk_empresa",
            "codigo_empresa",
            "nome_empresa",
            layout.GOLD_TIMESTAMP_COLUMN,
        ]
        trips = [self.trip() for _ in range(900)]
        snapshots = [
            (run_id, *entry)
            for run_id in RUN_IDS + INVALID_RUN_IDS
            for entry in self.entries(7)
        ]
        return {
            layout.TRIP_LOG: (
                [*trip.COLUMNS, layout.BRONZE_TIMESTAMP_COLUMN],
                [(*row, NOW) for row in trips + trips[:40] + trips[:1] * 400],
            ),
            layout.COMPANY_LIST: (
                [*lookup_cols, layout.BRONZE_TIMESTAMP_COLUMN],
                self.entries(16, NOW),
            ),
            layout.DAY_TYPE_LIST: (
                [*lookup_cols, layout.BRONZE_TIMESTAMP_COLUMN],
                self.entries(9, NOW),
            ),
            layout.CAUSE_LIST: (
                cause_cols,
                [(*row, self.incident(), NOW) for row in self.entries(12)],
            ),
            "empresa_snapshots": (
                ["run_id", *lookup_cols],
                [*snapshots, ("2025-08-10T00-00-00Z", "x", "x")],
            ),
            "dim_empresa_anterior": (
                dim_cols,
                [(self.choice([-1, 1, 2, 3]), *row) for row in self.entries(24, NOW)],
            ),
            "bronze_files": (
                ["dataset", "run_id", "file_name", "size_bytes"],
                self.listing(),
            ),
            "raw_csv_lines": (
                ["dataset", "file_name", "line_no", "line_text"],
                self.raw_lines(),
            ),
        }

    def mostly(self, common_values: list, edge_cases: list):
        return self.choice(common_values if self.random() < 0.8 else edge_cases)

    def incident(self) -> str | None:
        return self.mostly([None, None, None, "VN", "VI"], ["vn", " VI", "VX", ""])

    def entries(self, count: int, *extra_values: object) -> list[tuple]:
        return [
            (self.mostly(CODES, EDGE_CASE_CODES), self.choice(NAMES), *extra_values)
            for _ in range(count)
        ]

    def trip(self) -> tuple:
        closed_at = (
            f"{self.mostly(DAYS, EDGE_CASE_DAYS)} {self.mostly(TIMES, EDGE_CASE_TIMES)}"
        )
        company, day_type, distance_m, passengers, cause = (
            self.mostly(CODES, EDGE_CASE_CODES) for _ in range(5)
        )
        return (
            *(self.mostly(DAYS, EDGE_CASE_DAYS), self.choice(LINES), company, day_type),
            self.mostly(["1", "01", "7"], [None, "", str(self.randrange(100))]),
            *(
                self.mostly(TIMES, EDGE_CASE_TIMES),
                self.mostly(TIMES, EDGE_CASE_TIMES),
                distance_m,
                passengers,
            ),
            *(
                self.incident(),
                cause,
                self.mostly([closed_at], [None]),
                self.choice([None, "a; b\\"]),
            ),
        )

    def listing(self) -> list[tuple]:
        return [
            (dataset, run_id, file_name, self.choice([0, 0, 10, 20, 21]))
            for dataset in ("a", "A", "b", "c", "")
            for run_id in self.sample(RUN_IDS + INVALID_RUN_IDS, self.randint(1, 11))
            for file_name in self.sample(
                ["_SUCCESS", "_temporary/0/_SUCCESS", "data.parquet"], 2
            )
        ]

    def csv_lines(self, rows: list[tuple]) -> list[str]:
        def format_row(row: tuple) -> str:
            texts = [(value or "").replace("\n", "") for value in (*row, "surplus")]
            fields = [
                f'"{text}"' if ";" in text or self.random() < 0.1 else text
                for text in texts
            ]
            return ";".join(fields[: self.mostly([len(row)], [1, 2, len(row) + 1])])

        return [
            self.mostly([format_row(row)], ["", " \t", ";", "#1;x", format_row(row)])
            for row in rows
        ]

    def raw_lines(self) -> list[tuple]:
        def make_trip_lines() -> list[str]:
            return self.csv_lines([self.trip() for _ in range(25)])

        company_lines = self.csv_lines(self.entries(12))
        files = {
            (layout.TRIP_LOG, "0 blank.csv"): ["", "\t"],
            (layout.TRIP_LOG, "A [1].csv"): [
                "",
                f"{HEADER};Km. (Total)",
                *make_trip_lines(),
                HEADER,
            ],
            (layout.TRIP_LOG, "a+b 100%.csv"): [
                f"\ufeff{HEADER.upper()}",
                *make_trip_lines(),
            ],
            (layout.TRIP_LOG, "março.csv"): [
                'Linha;"Viagem"; linha ;;Tipo\u00a0Dia',
                *make_trip_lines(),
            ],
            (layout.TRIP_LOG, "_late.csv"): [
                HEADER,
                *make_trip_lines(),
                "\x0c",
                " \x1a",
            ],
            (layout.TRIP_LOG, "only header.csv"): [HEADER],
            (layout.TRIP_LOG, "old.csv.bak"): [HEADER, *make_trip_lines()],
            (layout.TRIP_LOG, "loud.CSV"): [HEADER, *make_trip_lines()],
            (layout.COMPANY_LIST, "a.csv"): ["Tipo de Dia;Descricao", *company_lines],
            (layout.CAUSE_LIST, "a.csv"): [
                "Codigo Evento;Descricao;Codigo\u2003Viagem",
                "1;;VN",
            ],
            (layout.DAY_TYPE_LIST, "a.csv"): [" Tipo  de\tDia ;DESCRICAO"],
            ("frota", "a.csv"): ['VEÍCULO;"A;B";Ano Modelo;ano_modelo;;', "1;2"],
        }
        lines = [
            (*file_key, line_no, text)
            for file_key, texts in files.items()
            for line_no, text in enumerate(texts, start=1)
        ]
        return self.sample(lines, len(lines))
