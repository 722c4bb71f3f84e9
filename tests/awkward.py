"""Small edge-case tables. All data, including the corrupted text, is synthetic test data."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from flowsentry.schema import CLASSES, FLOAT_MEASURES, MEASURES, RARE_LABELS, WEB_LABELS
from tests.builders import make_flow

SOURCE_FILES = (
    "Monday-Day.a.csv",
    "Monday",
    "monday-lower.csv",
    "Friday-Late.b c%20=d:é.csv",
    "Friday-Late.e.csv",
    "Sunday.0007",
    "0042",
)
LABELS = ("BENIGN",) * 8 + (
    *CLASSES[1:4],
    *WEB_LABELS,
    *RARE_LABELS,
    "benign",
    "it's {new}",
)
# Clocks in New York skip the hour after this timestamp (start of DST).
_BEFORE_DST_CHANGE = datetime(2025, 3, 9, 1, 59, 59)


def build_edge_case_tables(reference_dir: str) -> dict[str, list]:
    rng = np.random.default_rng(7)
    layout = (
        pq.read_table(Path(reference_dir, "raw_layout.parquet"))
        .sort_by("column_no")
        .to_pylist()
    )
    header = [(column["raw_name"], column["field_name"]) for column in layout]
    flows = _flows(rng)
    score_log = _make_score_log(rng)
    # The stored models raise no alerts on random measures, so one upload uses attacks from the supplied data.
    attacks = pq.read_table(
        Path(reference_dir, "flows.parquet"), filters=[("label", "!=", "BENIGN")]
    ).to_pylist()[:40]
    return {
        "flows": flows,
        "capture_lines": _make_capture_lines(header, flows),
        "upload_lines": _make_upload_lines(header, flows, attacks),
        "fold_predictions": _make_fold_predictions(rng),
        "score_log": score_log,
        "analyst_reviews": _make_reviews(rng, score_log),
    }


def _flows(rng: np.random.Generator) -> list[dict]:
    def random_measures() -> dict:
        values = {
            name: int(rng.integers(0, 40)) ** 2
            for name in MEASURES
            if not name.startswith("const")
        }
        values |= {name: values[name] / 8 for name in FLOAT_MEASURES}
        return values | {
            "init_win_bytes_forward": int(rng.choice([-1, 0, 8192])),
            "init_win_bytes_backward": int(rng.choice([-1, -2, 255])),
            "subflow_fwd_packets": values["total_fwd_packets"],
            "subflow_bwd_packets": -3 * values["total_fwd_packets"],
            "fwd_urg_flags": 0,
        }

    rows = [
        make_flow(
            0,
            str(rng.choice(SOURCE_FILES)),
            str(rng.choice(LABELS)),
            **random_measures(),
        )
        for _ in range(200)
    ]
    # Add skew: duplicates of one flow make up a third of the table.
    rows += [
        rows[0] | {"source_file": str(rng.choice(SOURCE_FILES))} for _ in range(120)
    ]
    variants = [
        {"flow_iat_std": 0.0},
        {"flow_iat_std": -0.0, "source_file": "0042"},
        {"flow_bytes_s": math.nan},
        {"flow_bytes_s": None, "source_file": "0042"},
        {"flow_bytes_s": math.inf},
        {"flow_packets_s": -math.inf, "flow_duration": -1},
        {"flow_duration": -5},
        {"flow_duration": None},
        {"idle_max": None, "idle_min": 0},
        {"idle_max": 0, "idle_min": None},
        {"idle_std": math.inf},
        {"label": None},
        {"label": None},
        {"label": "Bot"},
        {"label": "DDoS"},
        {"label": "PortScan", "source_file": "Monday"},
        {"fwd_header_length": -32_212_234_632, "bwd_header_length": None},
        {"idle_max": 2**53},
        {"idle_max": 2**53 + 1},
        {"fin_flag_count": -32768, "syn_flag_count": 32768},
        dict.fromkeys(MEASURES) | {"label": None},
    ]
    rows += [rows[1] | variant for variant in variants]
    ids = rng.permutation(len(rows)) * 1_000_003 - 5_000_000
    return [row | {"flow_id": int(flow_id)} for row, flow_id in zip(rows, ids)]


def _to_csv_lines(header: list[tuple[str, str]], rows: list[dict]) -> list[str]:
    def to_cell(value: object) -> str:
        return "" if value is None else str(value)

    return [
        ",".join(name for name, _ in header),
        *(",".join(to_cell(row.get(key)) for _, key in header) for row in rows),
    ]


def _make_edge_case_rows(base: dict) -> list[dict]:
    non_numbers = (
        "12d",
        "1.0f",
        "0x1F",
        "0x1p3",
        "NAN",
        "nan",
        " N/A\t",
        "",
        "-",
        ".",
        "1e",
        "1 2",
    )
    non_numbers += ("\u0663", "7\x0b", "7\r")
    numbers = (
        "INF",
        "-Infinity",
        "+inf",
        "1e999",
        "+.5",
        "5.",
        " 1E+02\t",
        "-1.0",
        "-0",
        "007",
        "12.5",
    )
    columns = ("flow_bytes_s", "init_win_bytes_forward")
    return [
        base | {column: text} for text in non_numbers + numbers for column in columns
    ]


def _make_capture_lines(
    header: list[tuple[str, str]], flows: list[dict]
) -> list[tuple]:
    base = flows[2]
    raw_labels = (
        " BENIGN ",
        "Web Attack \ufffd XSS",
        "Web  Attack\t\u2013 XSS",
        "Web Attack \x96 XSS",
        "",
        " NA",
    )
    duplicate_index = [
        index for index, (_, key) in enumerate(header) if key == "fwd_header_length"
    ][1]
    copy_header = [
        (name, "copy" if index == duplicate_index else key)
        for index, (name, key) in enumerate(header)
    ]
    copy_rows = [
        base | {"fwd_header_length": a, "copy": b}
        for a, b in [(1, "1.0"), (1, 2), ("", "x"), ("NA", 0)]
    ]
    ragged = _to_csv_lines(header, flows[20:24])
    files = {
        "0001.first.csv": [
            "",
            " \t",
            *(f"\ufeff{line}\r" for line in _to_csv_lines(header, flows[:12])),
        ],
        "Zulu.last.csv": _to_csv_lines(
            header[::-1], flows[8:16] + [base | {"flow_duration": 77_777}] * 2
        ),
        "Monday.labels.csv": _to_csv_lines(
            header, [base | {"label": text} for text in raw_labels]
        ),
        "cells.csv": _to_csv_lines(header, _make_edge_case_rows(base)),
        "copies.csv": _to_csv_lines(copy_header, copy_rows),
        "ragged.csv": [
            ragged[0],
            ragged[1] + ",",
            "\r",
            ragged[2][:40],
            ",",
            ragged[3],
        ],
        "no-label.csv": _to_csv_lines(header[:30], flows[:2]),
        "header-only.csv": ["a, a,\ta  b,a b,"],
    }
    encoded = {name: [line.encode() for line in lines] for name, lines in files.items()}
    header_line, dashed, accented = _to_csv_lines(
        header, [base | {"label": "Web Attack \u2013 XSS"}, base | {"label": "Café"}]
    )
    encoded["legacy.csv"] = [
        header_line.encode("utf-8-sig"),
        dashed.encode("cp1252"),
        accented.encode(),
        b"\xe9,\x81",
    ]
    encoded["empty.csv"] = [None]
    # Large gaps between line numbers spread each file across many pages.
    return [
        (name, 30_000 * i - 70_000, line)
        for name, lines in encoded.items()
        for i, line in enumerate(lines)
    ]


def _make_upload_lines(
    header: list[tuple[str, str]], flows: list[dict], attacks: list[dict]
) -> list[tuple]:
    valid_lines = _to_csv_lines(header[:-1], flows[30:36])
    messy_header = [(name.replace(" ", " \t"), key) for name, key in header[::-1]]
    messy_header += [("Note", "x"), ("Flow Duration", "label"), ("", "")]
    uploads = [
        valid_lines,
        [None],
        [" ", "\ufeff\r"],
        valid_lines[:1],
        [*valid_lines, valid_lines[1] + ","],
        ["\x00\x02PK\ufffd", "\x7f,\x01"],
        [line.replace(",", ";") for line in valid_lines],
        _to_csv_lines(
            [column for column in header if "IAT" not in column[0]], flows[:2]
        ),
        _to_csv_lines(
            [(name.lower(), key) for name, key in header[:3]] + header[3:], flows[:2]
        ),
        ["", *(f"{line}\r" for line in _to_csv_lines(messy_header, flows[:9]))],
        _to_csv_lines(header, _make_edge_case_rows(flows[2])),
        _to_csv_lines(header, flows[-21:]),
        [valid_lines[0], valid_lines[1][:25], ","],
        _to_csv_lines(header, attacks),
    ]
    return [
        (upload_id, 20_000 * i, line)
        for upload_id, lines in enumerate(uploads)
        for i, line in enumerate(lines)
    ]


def _make_class_probs(rng: np.random.Generator) -> list[float]:
    edge_cases = (
        [0.5, 0, 0.5],
        [0, 0.999],
        [0.001, 0.9989, 0.001],
        [0, 0.5, 0.5],
        [0.4, 0.6],
        [],
    )
    if rng.random() < 0.2:
        prefix = edge_cases[rng.integers(len(edge_cases))]
        return [*prefix, *[0.0] * (len(CLASSES) - len(prefix))]
    return rng.dirichlet([0.6] + [0.08] * (len(CLASSES) - 1)).tolist()


def _make_fold_predictions(rng: np.random.Generator) -> list[tuple]:
    runs = {
        "trees__weights": (700, 5, CLASSES),
        "one fold": (12, 1, CLASSES[1:3]),
        "normal/only": (9, 3, CLASSES[:1]),
    }
    return [
        (
            sample,
            name,
            int(rng.integers(n_folds)) + 1,
            str(rng.choice(classes)),
            _make_class_probs(rng),
        )
        for name, (n_samples, n_folds, classes) in runs.items()
        for sample in range(n_samples)
    ]


def _make_score_log(rng: np.random.Generator) -> list[tuple]:
    rows = []
    for row_no in range(500):
        days = int(rng.choice([0, 1, 4]))
        seconds = int(rng.choice([0, 1, 901, 4000]))
        flow_time = _BEFORE_DST_CHANGE + timedelta(days, seconds)
        logged_at = flow_time + timedelta(seconds=int(rng.choice([5, 3600, 3601])))
        forest_score = float(
            rng.choice(
                [
                    -0.601,
                    -0.625,
                    round(rng.uniform(-0.7, -0.4), 2),
                    rng.uniform(-0.7, -0.4),
                ]
            )
        )
        batch_id = int(rng.choice([1, 1, 2, 3, 2**40]))
        lof_score = None if batch_id == 3 else float(rng.choice([-0.64, rng.normal()]))
        attack_prob = float(rng.choice([0.0, 0.5, 1.0, rng.random()]))
        flow_time = None if rng.random() < 0.05 else flow_time
        rows.append(
            (
                batch_id,
                row_no,
                str(rng.choice(SOURCE_FILES)),
                flow_time,
                logged_at,
                _make_class_probs(rng),
                attack_prob,
                forest_score,
                lof_score,
            )
        )
    return rows + rows[:30] + rows[:1] * 250


def _make_reviews(rng: np.random.Generator, score_log: list[tuple]) -> list[tuple]:
    reviewed_keys = [row[:2] for row in score_log if row[0] != 2] + [
        (1, 9_000),
        (1, 9_000),
        (2, 9_001),
        (77, 1),
    ]
    return [
        (
            *key,
            rng.choice([*LABELS, None]),
            _BEFORE_DST_CHANGE + timedelta(minutes=int(rng.choice([0, 45, 70]))),
        )
        for key in reviewed_keys
        for _ in range(rng.integers(4))
    ]
