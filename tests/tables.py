"""Helpers for building small Parquet test datasets. All added rows are synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TABLES = (
    "flows",
    "capture_files",
    "capture_lines",
    "signatures",
    "mitigations",
    "ratings",
    "responses",
    "embeddings",
)

NAN, INF = float("nan"), float("inf")

# A wall-clock time that does not exist in the time zone of the test session.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)


def load(data_dir: str | Path, name: str) -> pa.Table:
    return pq.read_table(Path(data_dir) / f"{name}.parquet")


def save(data_dir: Path, tables: dict[str, pa.Table]) -> str:
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def append_table_file(data_dir: Path, name: str, rows: pa.Table) -> None:
    """Write the rows to a new Parquet part file in the table's directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def write_empty_tables(source_dir: str, output_dir: Path) -> str:
    return save(
        output_dir, {name: load(source_dir, name).slice(0, 0) for name in TABLES}
    )


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    """Add edge-case rows and split each table into three files, so that colocating its rows requires a shuffle."""
    tables = {name: load(source_dir, name) for name in TABLES}
    source_rows = {name: table.to_pylist() for name, table in tables.items()}
    files, lines = _edge_case_captures()
    edge_case_rows = {
        "flows": _edge_case_flows(source_rows["flows"]),
        "capture_files": files,
        "capture_lines": lines,
        "signatures": _edge_case_signatures(source_rows["signatures"]),
        "ratings": _edge_case_ratings(len(source_rows["ratings"])),
        "responses": _edge_case_responses(len(source_rows["responses"])),
        "embeddings": _edge_case_embeddings(source_rows["embeddings"]),
    }
    for name, table in tables.items():
        all_rows = source_rows[name] + edge_case_rows.get(name, [])
        for part in range(3):
            append_table_file(
                output_dir, name, pa.Table.from_pylist(all_rows[part::3], table.schema)
            )
    return str(output_dir)


def _edge_case_flows(flows: list[dict]) -> list[dict]:
    base_row = next(
        flow for flow in flows if flow["label"] == "DDoS" and flow["flow_duration"]
    )
    base_row = {
        **base_row,
        "started_at": DST_GAP_TIMESTAMP,
        "received_at": DST_GAP_TIMESTAMP + timedelta(hours=1),
    }
    preserved_columns = ("sensor_id", "received_at", "label")
    variants = [
        {},
        {"flow_bytes_s": NAN, "flow_packets_s": -INF, "flow_iat_mean": INF},
        {"bulk_rate_mean": NAN, "idle_mean": -0.0},
        {name: None for name in base_row if name not in preserved_columns},
        {"received_at": DST_GAP_TIMESTAMP + timedelta(hours=1, microseconds=1)},
        {"received_at": datetime(2025, 2, 1), "started_at": None},
        {"label": None, "dst_ip": None},
        {"label": "", "src_ip": ""},
        {"label": "it's `odd` \\ 100%/=*"},
        {"label": "007"},
        {"label": "x" * 400, "payload_hint": "y" * 20_000},
        {"label": "beNIGN "},
        {"label": "Worm"},
        *[{"label": "Twins", "flow_duration": 10 * (i % 2)} for i in range(5)],
    ]
    edge_case_rows = [
        {**base_row, **variant, "flow_id": 900_000 + i}
        for i, variant in enumerate(variants)
    ]
    return edge_case_rows + [edge_case_rows[0]] * (len(flows) // 2)


def _edge_case_signatures(signatures: list[dict]) -> list[dict]:
    """Return signatures with non-contiguous, unsorted profile IDs and a label with flows equidistant from two centres."""
    base_row = signatures[0]
    return [
        {
            **base_row,
            "signature_id": 901,
            "label": "Twins",
            "profile_id": 2,
            "flow_duration": 5.0,
        },
        {
            **base_row,
            "signature_id": 902,
            "label": "Twins",
            "profile_id": 0,
            "flow_duration": 15.0,
        },
        {**base_row, "signature_id": 903, "label": "", "profile_id": 0},
    ]


def _edge_case_captures() -> tuple[list[dict], list[dict]]:
    header = '\tFlow Duration ,Destination.Port,"Remark, long",Remark,Total Fwd/Packets,Flow Bytes/s, LABEL'
    # Synthetic CSV lines, intentionally malformed.
    lines_by_file_id = {
        901: [
            header,
            '+5,80,"a, b","c,,d",1,1e3,ATTACK',
            "007,-80,,,2.,.5,ATTACK",
            "2147483647,80,,,3,-Inf,BENIGN",
            "-2147483648,80,,,4,1e999,BENIGN",
            '1,"81","","",5,NaN,"BENIGN"',
            f'1,80,"{"long, " * 20_000}",,6,1,BENIGN',
            "1,80,,,7,1,",
            "1,80,,,8,1,ATTACK,surplus",
            "1,80",
            ",,,,,,",
            " \t ",
            "",
            None,
            header,
            *["9,443,,,1,2.5,ATTACK"] * 170,
        ],
        902: [
            "label,flow_bytes_s,wide,huge",
            "ATTACK, 1,2147483648,9223372036854775808",
            "ATTACK,1d,1,1",
        ],
        903: ["label,,", "ATTACK,1,2"],
        904: ["  ", "ATTACK,1"],
        905: ["Label"],
        906: ["label,", "ATTACK,0x10"],
    }
    files = [
        {
            "file_id": file_id,
            "file_name": f"{file_id}.csv",
            "delivered_at": DST_GAP_TIMESTAMP,
            "header_line": file_lines[0],
        }
        for file_id, file_lines in lines_by_file_id.items()
    ]
    lines = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, file_lines in {
            **lines_by_file_id,
            999: ["never delivered", "ATTACK,1", None],
        }.items()
        for line_no, text in enumerate(file_lines[1:], 2)
    ]
    return files, lines


def _edge_case_ratings(source_row_count: int) -> list[dict]:
    outcomes = [
        ("DDoS_P0", "Isolate-Host", 0.0, DST_GAP_TIMESTAMP),
        ("DDoS_P0", "Isolate-Host", 1.0, DST_GAP_TIMESTAMP),
        ("DDoS_P0", "Isolate-Host", 1.0000001, DST_GAP_TIMESTAMP),
        ("DDoS_P0", "Isolate-Host", INF, DST_GAP_TIMESTAMP),
        ("DDoS_P0", "Isolate-Host", NAN, DST_GAP_TIMESTAMP),
        ("Tied_P1", "Isolate-Host", 0.1 + 0.2, None),
        ("Tied_P1", "Blacklist-IP", 0.3, None),
        ("Tied_P1", "Blacklist-IP", 0.3, None),
        ("A_P1_P007", "Blacklist-IP", 0.5, DST_GAP_TIMESTAMP),
        ("Long_P1234567890", "Blacklist-IP", 0.5, DST_GAP_TIMESTAMP),
        ("Break_P1\n", "Blacklist-IP", 0.5, DST_GAP_TIMESTAMP),
        ("_P3", "Blacklist-IP", 0.1, DST_GAP_TIMESTAMP),
        ("", "Blacklist-IP", 0.8, DST_GAP_TIMESTAMP),
        (None, None, None, None),
    ]
    columns = ("rating_id", "profile_key", "action", "effectiveness", "rated_at")
    edge_case_rows = [
        dict(zip(columns, (900_000 + i, *outcome)))
        for i, outcome in enumerate(outcomes)
    ]
    return edge_case_rows + [edge_case_rows[0]] * (source_row_count // 2)


def _edge_case_responses(source_row_count: int) -> list[dict]:
    boundary_delays = [
        timedelta(0),
        timedelta(hours=1),
        timedelta(hours=1, microseconds=1),
        timedelta(microseconds=-1),
    ]
    delays = boundary_delays + [
        timedelta(seconds=20.25 * i) for i in range(source_row_count // 2)
    ]
    base_row = {"flow_id": 900_000, "action": "Blacklist-IP"}
    edge_case_rows = [
        {
            **base_row,
            "response_id": 900_000 + i,
            "effectiveness": (i % 11) / 10,
            "applied_at": DST_GAP_TIMESTAMP + delay,
        }
        for i, delay in enumerate(delays)
    ]
    return edge_case_rows + edge_case_rows[:3] + [{"response_id": 999_999}]


def _edge_case_embeddings(embeddings: list[dict]) -> list[dict]:
    vector = embeddings[0]["embedding"]
    variants = [
        (0, None),
        (0, vector[:63]),
        (None, vector),
        (1, [NAN, None, INF, *vector[3:]]),
        *[(77, vector)] * 2,
        *[(88, vector)] * 4,
        *[(0, vector)] * (len(embeddings) // 2),
    ]
    return [
        {"vec_id": 900_000 + i, "label": label, "embedding": v}
        for i, (label, v) in enumerate(variants)
    ]
