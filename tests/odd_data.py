"""Generators for small edge-case input tables. All names, amounts and corrupted lines are synthetic.

Values are drawn from small pools, so ties, duplicates, nulls, cycles and dangling references are common.
"""

from __future__ import annotations

import io
import shutil
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

FILERS = [str(number) for number in (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 20, 100)] + [
    " 7",
    "",
]
FILINGS = [1] * 12 + list(range(2, 30))
SURNAMES = [
    "Ames",
    "AMES ",
    " ames",
    "Amos",
    "Ams",
    "Åmes",
    "Am𠮷s",
    "Bolt",
    "Boltz",
    "Crane",
    "Dunn",
    "Eck",
    "",
    " ",
]
FIRST_NAMES = ["Jo", "jo ", "Joe", ""]
AMOUNTS = [
    Decimal(text)
    for text in ("0", "0.37", "-0.37", "5", "5", "-5", "1234.50", "9999999999.99")
]
DAYS = [
    *[date(2022, 8, 1), date(2022, 10, 31)] * 4,
    *(date(2022, 10, 15) + timedelta(offset) for offset in range(0, 30, 2)),
    *(
        date(2021, 12, 31) + timedelta(offset)
        for offset in (-89, -88, -30, 0, 1, 30, 31, 60, 365, 366)
    ),
    date(1901, 1, 1),
    date(2015, 3, 3),
    date(2020, 2, 29),
    date(2029, 12, 31),
    date(2030, 1, 1),
]
MEMO_NUMBERS = ["M1", "m1", " M1", "M2", "M3", ""]
TRANSACTIONS = [f"T{number}" for number in range(8)]
DETAIL_VALUE_POOLS = {
    "filing_id": FILINGS,
    "amend_id": [-1, 0, 0, 0, 0, 1, 3, 3],
    "line_item": [1, 2, 3, 10],
}
TRANSACTION_VALUE_POOLS = {
    **DETAIL_VALUE_POOLS,
    "form_type": ["A", "A", "E", "E", "a"],
    "tran_id": TRANSACTIONS,
    "entity_cd": ["IND", "IND", "IND", "ind ", "COM", ""],
    "amount": AMOUNTS,
    "cmte_id": [*FILERS, "3 ", "999"],
    "memo_code": ["X", None, None, None],
    "memo_refno": MEMO_NUMBERS,
}
TABLE_VALUE_POOLS = {
    "filer_filings": (
        150,
        {
            "filer_id": FILERS,
            "filing_id": list(range(1, 34)),
            "period_id": list(range(95, 180, 3)),
            "form_id": [
                "F460",
                "F460",
                "F460",
                "f460",
                "F460 ",
                "F615",
                "E530",
                "e530",
                "X.`1",
                "",
            ],
            "filing_sequence": [0, 0, 0, 1, 2],
            "filing_date": DAYS,
            "rpt_start": DAYS[:3],
            "rpt_end": DAYS[:3],
        },
    ),
    "filername": (
        60,
        {
            "filer_id": FILERS,
            "xref_filer_id": [*FILERS[:4], "C1", "C2 ", "c2", " ", *[None] * 20],
            "filer_type": ["CLIENT", "FIRM"],
            "effect_dt": DAYS[-8:],
            "naml": SURNAMES[:4],
            "namf": FIRST_NAMES[:2],
            "namt": ["Dr", None, None],
            "nams": ["Jr", None, None],
            "city": ["Ely"],
        },
    ),
    "rcpt": (
        900,
        {
            **TRANSACTION_VALUE_POOLS,
            "ctrib_naml": SURNAMES,
            "ctrib_namf": FIRST_NAMES,
            "ctrib_zip4": ["11111", "11111-2222", " 11111", "22222", "123"],
            "ctrib_st": ["CA", "ca ", " ", "NV"],
            "ctrib_emp": ["Mill", " mill", "none", ""],
            "rcpt_date": DAYS,
        },
    ),
    "expn": (
        300,
        {
            **TRANSACTION_VALUE_POOLS,
            "form_type": ["A", "D", "E", "E", "D", "a"],
            "cand_naml": [*SURNAMES[:3], " ", None, None],
            "cand_namf": FIRST_NAMES[:2],
            "bal_name": ["Parks", " parks", "", None],
            "bal_num": ["7", None, None],
            "sup_opp_cd": ["S", "s ", "O", "?"],
            "expn_date": DAYS,
            "bakref_tid": [*TRANSACTIONS, "gone", *[None] * 8],
            "expn_code": ["LIT", "lit", ""],
            "expn_dscr": ["paper and ink", ""],
        },
    ),
    "smry": (
        200,
        {
            **DETAIL_VALUE_POOLS,
            "line_item": ["1", "1", "1 ", "2"],
            "form_type": ["A", "E", "F460"],
            "amount_a": AMOUNTS,
            "amount_b": AMOUNTS,
            "amount_c": [Decimal(0)],
        },
    ),
    "text_memo": (
        200,
        {
            **DETAIL_VALUE_POOLS,
            "ref_no": [*MEMO_NUMBERS, "M9"],
            "text4000": ["see", " see", "also", "É", ""],
        },
    ),
}

# Maps each declared type to (typical values, edge-case values).
FIELD_VALUES_BY_TYPE = {
    "int": (
        ["1", "2", "3", "0"],
        [
            "",
            "-",
            " 7 ",
            "+7",
            "007",
            "-0",
            "1.0",
            "2147483648",
            "٣",
            "\xa02",
            " ",
            "1\r",
        ],
    ),
    "decimal": (
        ["250", "12.5", "0"],
        [
            "",
            ".",
            ".5",
            "5.",
            "+1",
            "-0.004",
            "1.005",
            "-1.005",
            "1e3",
            "9999999999.995",
            "9999999999.994",
            " ",
            "1,5",
        ],
    ),
    "date": (
        ["7/4/2022 12:00:00 AM", "07/04/2022", "12/31/2021", "10/31/2022"],
        [
            "",
            " ",
            "13/1/2020",
            "2/30/2020",
            "1/1/0000",
            "1/1/20201",
            " 1/1/2020",
            "2022-03-04",
            " 2022-03-04\xa0",
            "2022-3-4",
        ],
    ),
    "text": (
        ["", "", "", "1", "Y", "N"],
        [" ", '"', "\\", "é", "𠮷" * 3, "x" * 21, "x" + " " * 300, "a\rb", "x" * 250],
    ),
}
LANDED_FILE_VARIANTS = {
    "DATA/RCPT_CD.TSV": "ok",
    "DATA_2/RCPT_CD.TSV": "swapped",
    "DATA/FILERNAME_CD.TSV": "ok",
    "DATA_2/FILERNAME_CD.TSV": "missing",
    "DATA/NAMES_CD.TSV": "ok",
    "DATA/CVR2_REGISTRATION_CD.TSV": "ok",
    "DATA/CVR_REGISTRATION_CD.TSV": "ok",
    "DATA/FILER_FILINGS_CD.TSV": "ok",
    "DATA/TEXT_MEMO_CD.TSV": "ok",
    "DATA/FILER_TO_FILER_TYPE_CD.TSV": "ok",
    "DATA/smry_CD.TSV": "ok",
    "DATA_2/SMRY_CD.TSV": "repeated",
    "DATA_3/SMRY_CD.TSV": "unknown",
    "DATA_2/NAMES_CD.TSV": "undecodable",
}
SNAPSHOTS = ["data_20221124", "data_20221125", "data_20221126"]


def _load_catalog(source_dir: Path) -> dict[str, list[tuple[str, str]]]:
    lines = (
        pq.read_table(source_dir / "catalog_lines.parquet")
        .sort_by("line_no")["line_text"]
        .to_pylist()
    )
    blocks = [
        block.split("\n")
        for block in "\n".join(line.strip() for line in lines).strip().split("\n\n")
    ]
    return {
        block[0]: [tuple(line.split(" ", 1)) for line in block[2:]] for block in blocks
    }


def _generate_record(rng: Random, table: str, columns: list[tuple[str, str]]) -> bytes:
    """Generate one record as one or more raw lines, randomly injecting the known types of corruption."""
    pools = [
        FIELD_VALUES_BY_TYPE[
            next(
                (
                    kind
                    for kind in FIELD_VALUES_BY_TYPE
                    if declared_type.startswith(kind)
                ),
                "text",
            )
        ]
        for _, declared_type in columns
    ]
    fields = [
        rng.choice(edge_cases if rng.random() < 1 / len(pools) else typical)
        for typical, edge_cases in pools
    ]
    surname_indices = [
        index for index, (name, _) in enumerate(columns) if name.endswith("_naml")
    ]
    fragments, fault = [fields], rng.randrange(14)
    if fault in (0, 1) and surname_indices:
        for index in sorted(
            rng.sample(surname_indices, rng.randint(1, len(surname_indices))),
            reverse=True,
        ):
            fields[index : index + 1] = [""] * rng.randint(1, 3) + [
                rng.choice(["Ames", "Ames", ""])
            ]
    elif fault in (2, 3):
        fields[5] = "1"
        fields += rng.choice([[""], ["", "", ""], ["x", ""], [" "]])
    elif fault in (4, 5) and table == "cvr2_registration":
        fields[7:8] = ["", rng.choice(["C12", "12", "c12", "12 "])]
    elif fault in (4, 5) and table == "cvr_registration":
        fields[:2] = [
            rng.choice(["1719434", "2329423", "5"]),
            rng.choice(["0", "0", "1"]),
        ]
        fields.insert(38, "stray")
    elif fault < 9 and table in ("names", "filername"):
        split_index = 2 if table == "names" else 6
        head = fields[:split_index]
        tail = [rng.choice(["", "lost"]), *fields[split_index:]]
        fragments = rng.choice(
            [[head, tail], [head, tail], [tail, head], [head], [tail]]
        )
    elif fault == 9:
        fragments = [fields[: rng.randrange(len(fields))]]
    invalid_utf8 = b"\xe2" if rng.random() < 0.03 else b""
    prefixes = [b""] * 9 + [b"\r"]
    line_endings = [b"\n", b"\r\n", b"\r\r\n"]
    lines = ("\t".join(fragment).encode() + invalid_utf8 for fragment in fragments)
    return b"".join(
        rng.choice(prefixes) + line + rng.choice(line_endings) for line in lines
    )


def generate_landed_files(source_dir: Path, rng: Random) -> dict[str, bytes]:
    catalog, files = _load_catalog(source_dir), {}
    for path, drift in LANDED_FILE_VARIANTS.items():
        table = path.split("/")[1].removesuffix("_CD.TSV").lower()
        columns = list(catalog[table])
        if drift == "swapped":
            columns[1], columns[19] = columns[19], columns[1]
        columns_by_drift = {
            "missing": columns[:-1],
            "repeated": columns + columns[:1],
            "unknown": [*columns, ("pk", "int")],
        }
        columns = columns_by_drift.get(drift, columns)
        header = "\t".join(name.upper() for name, _ in columns).encode() + (
            b"\xff\n" if drift == "undecodable" else b"\r\n"
        )
        records = [_generate_record(rng, table, columns) for _ in range(70)]
        for snapshot in SNAPSHOTS:
            content = header + b"".join(records)
            files[f"data/{snapshot}/{path}"] = (
                content[:-1] if rng.random() < 0.3 else content
            )
            if rng.random() < 0.5:
                records = [record for record in records if rng.random() < 0.9]
            records += rng.sample(records, 3) + [
                _generate_record(rng, table, columns) for _ in range(rng.choice([0, 5]))
            ]
    first_dir, second_dir, third_dir = (f"data/{snapshot}" for snapshot in SNAPSHOTS)
    del files[f"{second_dir}/DATA/CVR_REGISTRATION_CD.TSV"]
    payments = [
        _generate_record(Random(seed), "lpay", catalog["lpay"]) for seed in range(70)
    ]
    header = "\t".join(name.upper() for name, _ in catalog["lpay"]).encode()
    return files | {
        f"{third_dir}/DATA/LPAY_CD.TSV": b"".join([header, b"\n", *payments]),
        f"{second_dir}/DATA/TEXT_MEMO_CD.TSV": b"",
        f"{third_dir}/DATA/FILERS_CD.TSV": b"FILER_ID",
        f"{third_dir}/DATA/STRANGE_CD.TSV": b"A_NAML\tB\n\tx\ty\n",
        f"{second_dir}/DATA/STRANGE_CD.TSV": b"A_NAML\tB\n",
        f"{third_dir}/DATA/BLANK_CD.TSV": b"\n\n",
        f"{first_dir}/DATA/INDEX.TSV": b"a\nb",
        f"{first_dir}/DATA/notes.txt": b"a\n",
        f"{first_dir}/export.zip": bytes(range(256)) * 3,
    }


def _generate_audit_tables(
    rng: Random, landed_filenames: list[str]
) -> dict[str, list[dict]]:
    filenames = [
        f"data/data_{day}/{path}"
        for day in ("20200101", "20200102", "20200230", "20210505")
        for path in (
            "DATA/RCPT_CD.TSV",
            "DATA_2/RCPT_CD.TSV",
            "DATA/EXPN_CD.TSV",
            "DATA/INDEX.TSV",
            "export.zip",
        )
    ]
    recorded_files = [
        {
            "pk": pk,
            "filename": rng.choice(filenames + landed_filenames[:3]),
            "num_bytes": rng.randrange(100),
            "last_mod": "2020-01-01",
            "num_lines": rng.choice([None, 0, 3, 1000]),
            "sha1_digest": rng.choice("ab"),
            "target": rng.choice([None, "rcpt", "expn", "smry", "loan"]),
        }
        for pk in rng.sample(range(100), 30)
    ]
    file_imports = [
        {
            "pk": pk,
            "filename": rng.choice(filenames[3:]),
            "num_read": rng.choice([0, 1, 4, 997, 1000]),
            "error_count": rng.choice([0, 0, 1, 3, 10, 90]),
            "import_dt": datetime(2020, 1, 1)
            + timedelta(minutes=15 * rng.randrange(30), seconds=rng.randrange(2)),
        }
        for pk in rng.sample(range(200), 90)
    ]
    return {"recorded_files": recorded_files, "file_imports": file_imports}


def write_edge_case_tables(source_dir: Path, output_dir: Path, seed: int) -> None:
    """Write all input tables to ``output_dir``, reusing the schemas and static tables in ``source_dir``."""
    rng = Random(seed)
    files = generate_landed_files(source_dir, rng)
    tables = _generate_audit_tables(rng, list(files))
    tables["dump_lines"] = [
        {
            "filename": name,
            "line_no": line_no,
            "line_bytes": line,
            "modified_at": datetime(2022, 11, 26, 23, 59),
        }
        for name, content in files.items()
        for line_no, line in enumerate(io.BytesIO(content).readlines() or [b""], 1)
    ]
    for name, (num_rows, pools) in TABLE_VALUE_POOLS.items():
        rows = [
            {
                column: rng.choice(pool)
                for column, pool in pools.items()
                if rng.random() > 0.08
            }
            for _ in range(num_rows)
        ]
        tables[name] = rows + rng.sample(rows, num_rows // 10) + [{}]
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, pq.read_schema(source_dir / f"{name}.parquet")),
            output_dir / f"{name}.parquet",
        )
    for name in ("catalog_lines", "filing_period", "form_type_names"):
        shutil.copyfile(source_dir / f"{name}.parquet", output_dir / f"{name}.parquet")
