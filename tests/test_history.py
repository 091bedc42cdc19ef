"""Tests for seed file loading and backup fallback. All contents, malformed or not, are synthetic."""

import math

from earnlens.operators import audits, history
from earnlens.sources.landing import read_seed_folder
from tests.support import day, make_df, rows

HEADER = "date,pe_ratio,pe_source\n"
VALID_LINE = "2024-01-01,20.5,seed\n"
PADDING = "\n" * 100


def files(spark, **contents):
    return make_df(
        spark, "ratio_files", [{"ticker": t, "content": c} for t, c in contents.items()]
    )


def make_backup_pairs_df(spark, *pairs):
    columns = ("pair_id", "ticker", "date", "pe_ratio")
    return make_df(spark, "backup_pairs", [dict(zip(columns, pair)) for pair in pairs])


def test_each_line_gets_first_matching_outcome(spark):
    expected_by_line = {
        " 2024-01-15 , -1.5e1 , padded ": (
            day("2024-01-15"),
            -15.0,
            " padded ",
            "kept",
        ),
        '"2024-02-01","0","a, ""b"""': (day("2024-02-01"), 0.0, 'a, "b"', "kept"),
        "2024-03-01,7": (day("2024-03-01"), 7.0, None, "kept"),
        '2024-04-01,7d,""': (day("2024-04-01"), None, None, "no_ratio"),
        ",NaN,seed": (None, None, "seed", "no_date"),
        " ": (None, None, None, "no_date"),
        "2023-02-29,x,seed": (None, None, "seed", "bad_date"),
        "total,1,seed,": (None, None, None, "too_many_fields"),
    }
    parsed_df = history.scan_ratio_csv(
        files(spark, A=HEADER + "\n" + "\n".join(expected_by_line))
    )
    assert rows(parsed_df) == [
        ("A", n, *fields) for n, fields in enumerate(expected_by_line.values(), start=3)
    ]


def test_columns_are_resolved_from_each_file_header(spark):
    files_df = files(
        spark,
        plain=HEADER + VALID_LINE + PADDING,
        reordered='note,pe_source,"pe_ratio",date\n"x,y",seed,20.5,2024-01-01'
        + PADDING,
        windows="\ufeff" + (HEADER + VALID_LINE + PADDING).replace("\n", "\r\n"),
        repeated="date,pe_ratio,pe_source,pe_ratio\n2024-01-01,20.5,seed,99" + PADDING,
    )
    parsed_rows = rows(
        history.scan_ratio_csv(files_df), "date", "pe_ratio", "pe_source", "outcome"
    )
    assert parsed_rows == [(day("2024-01-01"), 20.5, "seed", "kept")] * 4


def test_invalid_file_falls_back_entirely_to_backup(spark):
    contents = {
        "ok": (HEADER + VALID_LINE).ljust(101, "\n"),
        "too_small": (HEADER + VALID_LINE).ljust(100, "\n"),
        "unreadable": None,
        "missing_column": HEADER.title() + VALID_LINE + PADDING,
        "too_many_fields": HEADER
        + VALID_LINE
        + "x,1,seed\n2024-02-01,1,seed,stray"
        + PADDING,
        "bad_date": HEADER + VALID_LINE + "2024-13-01,1,seed" + PADDING,
        "no_valid_row": HEADER + PADDING,
    }
    statuses = [*contents, "missing"]
    backup_df = make_backup_pairs_df(
        spark, *((n, ticker, "2020-01-01", 9.0) for n, ticker in enumerate(statuses))
    )
    files_df = files(spark, **contents)
    lines_df = history.scan_ratio_csv(files_df)

    audit_df = audits.ratio_file_audit(files_df, lines_df, backup_df)
    assert rows(audit_df, "ticker", "verdict") == sorted(zip(statuses, statuses))
    loaded_rows = rows(
        history.history_with_fallback(lines_df, backup_df),
        "ticker",
        "pe_ratio",
        "origin",
    )
    assert loaded_rows == sorted(
        (t, 20.5, "csv") if t == "ok" else (t, 9.0, "backup") for t in statuses
    )


def test_deduplicates_to_last_valid_value_per_date(spark):
    content = HEADER + VALID_LINE + "2024-01-01,21,\n2024-01-01,n/a,seed" + PADDING
    backup_df = make_backup_pairs_df(
        spark,
        (2, "B", "2024-01-01", 0.0),
        (1, "B", "2024-01-01", 5.0),
        (3, "B", "2024-01-01", math.nan),
        (4, "B", "2024-02-30", 5.0),
        (5, "B", None, 5.0),
    )
    history_df = history.history_with_fallback(
        history.scan_ratio_csv(files(spark, A=content)), backup_df
    )
    assert rows(history_df) == [
        ("A", day("2024-01-01"), 21.0, None, "csv"),
        ("B", day("2024-01-01"), 0.0, "seed", "backup"),
    ]


def test_scan_tolerates_malformed_quoting(spark):
    content = HEADER + '2024-01-01,1,"open\n2024-02-01,2,"' + 'a""' * 50_000 + '\n"'
    assert (
        history.scan_ratio_csv(files(spark, A=content)).filter("outcome != ''").count()
        == 3
    )


def test_reads_seed_files_from_folder(spark, tmp_path):
    content = "\ufeff" + HEADER + "2024-01-01,1,révisé\r\n"
    (tmp_path / "^A B.QV.csv").write_bytes(content.encode())
    (tmp_path / "LATIN.csv").write_bytes("révisé".encode("latin-1"))
    (tmp_path / "notes.txt").write_text("not a seed file")
    assert rows(read_seed_folder(spark, str(tmp_path))) == [
        ("LATIN", None),
        ("^A B.QV", content),
    ]
    assert rows(read_seed_folder(spark, str(tmp_path / "absent"))) == []
