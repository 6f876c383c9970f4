"""Tests for line parsing, quarantine and sorted text output. All malformed lines are synthetic test data."""

import bz2
import gzip
import zlib

import pyarrow as pa
import pytest

from cotaste.operators.titles import latest_titles
from cotaste.plans import files, files_sql
from cotaste.sources import layouts
from cotaste.sources.filesystem import Location
from cotaste.sources.textfiles import (
    MalformedLineHandler,
    MalformedLineError,
    export_lines,
    read_lines,
    read_numbered_lines,
    write_sorted_text,
)
from tests.support import assert_same_table, read_text, rows, settings, write_text

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.files.maxPartitionBytes": 700,
}

# Input lines and their expected parsed values for each layout; None means the line is malformed.
CASES = {
    layouts.RATINGS: {
        "1,2,3.0,extra": (1, 2, 3.0),
        "1,2,3,5": (1, 2, 3.0),
        "\t+1, 002 ,.5\r": (1, 2, 0.5),
        "-9223372036854775808,3000000000,1.0E7": (-(2**63), 3_000_000_000, 1e7),
        **dict.fromkeys(
            [
                "",
                "1,2",
                "1,2,",
                "user,item,rating",
                "1,7.0,3",
                '"1","2","3"',
                "1;2;3",
                f"{BYTE_ORDER_MARK}1,2,3",
            ]
        ),
        **dict.fromkeys(
            [
                "1,2,NaN",
                "1,2,Infinity",
                "1,2,1e999",
                "1,2,4d",
                "1,2,0x1p2",
                "1,2,.",
                "1,2,- 1",
                "1,٢,3",
            ]
        ),
        "9223372036854775808,1,1": None,
    },
    layouts.HISTORY: {
        "1,2": (1, 2),
        "1,2,anything": (1, 2),
        "1": None,
        "1\t2": None,
        "guest,2": None,
    },
    layouts.TITLES: {
        "2,Red, Blue": (2, "Red"),
        "3, Part: Two \t": (3, " Part: Two"),
        "4, ,x": (4, " "),
        "5, ": None,
    },
    layouts.PROFILES: {
        "\t1\t 3:4, 2:1.5:x\tarchive": (1, ((3, 4.0), (2, 1.5))),
        **dict.fromkeys(["1\t", "1\t2:3,", "1\t2:3,4", "1\t2:3,4:1e999", "1 2:3"]),
    },
    layouts.MATRIX: {
        "1: 2:9\t-3\told": (1, 2, -3),
        "1:2": None,
        "1\t3": None,
        "1:2\t2.5": None,
    },
    layouts.SCORES: {
        "1\t2:8.0E-01": (1, 2, 0.8),
        "1\t2": None,
        "1,2,0.5": None,
        "1\t2:NaN": None,
    },
}


def zstd_compress(data):
    return pa.compress(data, "zstd", asbytes=True)


def create_numbered_lines_df(spark, lines):
    return spark.createDataFrame(
        pa.table({"seq": range(len(lines)), "line": list(lines)})
    )


@pytest.mark.parametrize("layout", CASES, ids=lambda layout: layout.feed)
def test_parses_lines_according_to_layout(spark, layout):
    parsed_df = layout.parse(create_numbered_lines_df(spark, CASES[layout])).select(
        "line", "reason", *layout.columns
    )
    assert {
        line: None if reason else tuple(values)
        for line, reason, *values in rows(parsed_df)
    } == CASES[layout]


def test_malformed_lines_are_quarantined_unchanged(spark, tmp_path):
    path = write_text(
        tmp_path / "ratings.txt", ["user,item,rating", "1,2,3\r", "", "1,2,oops \r"]
    )
    valid_df = MalformedLineHandler(str(tmp_path / "bad")).load(
        read_lines(spark, path), layouts.RATINGS
    )
    assert rows(valid_df) == [(1, 2, 3.0)]
    assert rows(
        spark.read.parquet(str(tmp_path / "bad")).selectExpr(
            "line", "substring_index(reason, ':', 1)"
        )
    ) == [
        ("", "user_id"),
        ("1,2,oops \r", "rating"),
        ("user,item,rating", "user_id"),
    ]


def test_strict_mode_reports_first_malformed_line_and_file(spark, tmp_path):
    path = write_text(tmp_path / "new ratings.txt", ["1,2,3", "1,2,NaN", "x"])
    with pytest.raises(
        MalformedLineError, match=r"2 malformed.*'1,2,NaN' in line 2 of .*ratings\.txt"
    ):
        MalformedLineHandler(str(tmp_path / "bad"), strict=True).load(
            read_lines(spark, path), layouts.RATINGS
        )


@pytest.mark.parametrize(
    ("name", "encode"),
    [
        ("my ratings 100%.txt", bytes),
        ("ratings.txt.gz", gzip.compress),
        ("ratings.txt.gzip", gzip.compress),
        ("ratings.txt.zst", zstd_compress),
        ("ratings.txt.zstd", zstd_compress),
    ],
)
def test_leading_bom_makes_first_line_malformed(spark, tmp_path, name, encode):
    write_text(tmp_path / "in" / "clean.txt", ["7,8,1"])
    (tmp_path / "in" / name).write_bytes(encode(b"\xef\xbb\xbf1,2,3\n1,2,3\n4,5,2\n"))
    lines_df = read_lines(spark, str(tmp_path / "in"))
    assert rows(
        MalformedLineHandler(str(tmp_path / "bad")).load(lines_df, layouts.RATINGS)
    ) == [(1, 2, 3), (4, 5, 2), (7, 8, 1)]
    assert rows(spark.read.parquet(str(tmp_path / "bad")).select("line")) == [
        (f"{BYTE_ORDER_MARK}1,2,3",)
    ]
    with pytest.raises(MalformedLineError, match="1 malformed.* in line 1 of "):
        MalformedLineHandler(str(tmp_path / "bad"), strict=True).load(
            lines_df, layouts.RATINGS
        )


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_detects_boms_on_executors_for_many_files(
    request, session, tmp_path, monkeypatch
):
    spark = request.getfixturevalue(session)
    driver_calls = []
    starts_with = Location.starts_with
    monkeypatch.setattr(
        Location,
        "starts_with",
        lambda *args: driver_calls.append(args) or starts_with(*args),
    )
    encoders = {
        "txt": bytes,
        "gz": gzip.compress,
        "gzip": gzip.compress,
        "bz2": bz2.compress,
        "zstd": zstd_compress,
    }
    has_bom_by_file = {
        f"{index:03d} é%41+.{suffix}": index % 4 == 0
        for index in range(60)
        for suffix in encoders
    }
    has_bom_by_file |= {"marked.deflate": True, "plain.deflate": False}
    write_text(tmp_path / "in" / "empty.txt", [])
    write_text(tmp_path / "in" / "short.txt", ["7"])
    for name, has_bom in has_bom_by_file.items():
        encode = encoders.get(name.rpartition(".")[2], zlib.compress)
        (tmp_path / "in" / name).write_bytes(
            encode(f"{BYTE_ORDER_MARK * has_bom}1,2,3\n1,2,3\n".encode())
        )
    expected = [
        line
        for name in sorted(has_bom_by_file)
        for line in (BYTE_ORDER_MARK * has_bom_by_file[name] + "1,2,3", "1,2,3")
    ]
    assert [line for _, line in rows(read_lines(spark, str(tmp_path / "in")))] == [
        *expected,
        "7",
    ]
    assert len(driver_calls) == 2


def test_detects_boms_on_executors_for_hadoop_only_filesystem(
    spark, tmp_path, monkeypatch
):
    driver_calls = []
    starts_with = Location.starts_with
    monkeypatch.setattr(
        Location,
        "starts_with",
        lambda *args: driver_calls.append(args) or starts_with(*args),
    )
    bodies = [
        "1,2,3",
        "é🙂\r\n1,2,3\r",
        f"\n{BYTE_ORDER_MARK}later",
        f"{BYTE_ORDER_MARK}twice",
        "\n".join(map(str, range(900))),
    ]
    texts = [
        bom + body + end
        for bom in ("", BYTE_ORDER_MARK)
        for body in bodies
        for end in ("", "\n", "\n\n")
    ] * 2
    write_text(tmp_path / "in" / "empty.txt", [])
    for index, text in enumerate(texts):
        (tmp_path / "in" / f"{index:03d} é.txt").write_bytes(text.encode())
    (tmp_path / "in" / "packed.gz").write_bytes(
        gzip.compress(f"{BYTE_ORDER_MARK}packed\n".encode())
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.deliveries.link./mounted", tmp_path.as_uri()
    )
    expected = [line for text in texts for line in text.removesuffix("\n").split("\n")]
    with settings(spark, MANY_PARTITIONS_CONF):
        lines = rows(read_lines(spark, "viewfs://deliveries/mounted/in"))
    assert [line for _, line in lines] == [*expected, f"{BYTE_ORDER_MARK}packed"]
    assert len(driver_calls) == 1


@pytest.mark.parametrize(
    "marks", [("", BYTE_ORDER_MARK), ("",)], ids=["marked", "unmarked"]
)
def test_detects_boms_on_executors_for_compressed_files_on_hadoop_only_filesystem(
    spark, tmp_path, monkeypatch, marks
):
    monkeypatch.delattr(Location, "starts_with")
    encoders = {
        "gz": gzip.compress,
        "bz2": bz2.compress,
        "zst": zstd_compress,
        "deflate": zlib.compress,
    }
    bodies = [
        "1,2,3",
        "é🙂\r\n1,2,3\r",
        "\n{0}later",
        "{0}twice",
        '"open\\\n#{0}\n\0{0},',
        "1:2," * 3000 + "{0}",
    ]
    texts = [
        bom + body.format(marks[-1]) + end
        for bom in marks
        for body in bodies
        for end in ("", "\n")
    ]
    (tmp_path / "in").mkdir()
    for suffix, encode in encoders.items():
        for index, text in enumerate(texts):
            (tmp_path / "in" / f"{suffix}-{index:03d} é%41.{suffix}").write_bytes(
                encode(text.encode())
            )
    mount_table = f"packed{len(marks)}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./mounted", tmp_path.as_uri()
    )
    expected = [line for text in texts for line in text.removesuffix("\n").split("\n")]
    assert [
        line
        for _, line in rows(read_lines(spark, f"viewfs://{mount_table}/mounted/in"))
    ] == expected * len(encoders)


def test_file_with_bom_does_not_trigger_extra_scan_of_other_files(spark, tmp_path):
    write_text(tmp_path / "in" / "marked.txt", [f"{BYTE_ORDER_MARK}1,2,3"])
    # This file is truncated, so any full scan of it fails.
    (tmp_path / "in" / "other.gz").write_bytes(
        gzip.compress("\n".join(map(str, range(200_000))).encode())[:-1000]
    )
    lines_df = read_lines(spark, str(tmp_path / "in"))
    with settings(spark, {"spark.sql.files.ignoreCorruptFiles": True}):
        assert rows(lines_df.where("line LIKE '%,%'").select("line")) == [
            (f"{BYTE_ORDER_MARK}1,2,3",)
        ]


def test_preserves_bom_positions_when_file_partitioning_changes(spark, tmp_path):
    lines_per_file = [
        [BYTE_ORDER_MARK * (index % 2) + "first", *map(str, range(300))]
        for index in range(12)
    ]
    for index, file_lines in enumerate(lines_per_file):
        write_text(tmp_path / "in" / f"{index:02d}.txt", file_lines)
    lines_df = read_lines(spark, str(tmp_path / "in"))
    with settings(spark, MANY_PARTITIONS_CONF):
        assert [line for _, line in rows(lines_df)] == [
            line for file_lines in lines_per_file for line in file_lines
        ]


def test_reads_many_files_without_leading_bom_in_single_scan_without_join(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(Location, "starts_with")
    for index in range(100):
        write_text(
            tmp_path / "in" / f"{index:03d}.txt",
            [str(index), f"{BYTE_ORDER_MARK}later"],
        )
    lines_df = read_lines(spark, str(tmp_path / "in"))
    assert "Join" not in lines_df._jdf.queryExecution().optimizedPlan().toString()
    assert [line for _, line in rows(lines_df)] == [
        line for n in range(100) for line in (str(n), f"{BYTE_ORDER_MARK}later")
    ]


def test_keeps_latest_title_across_splits_and_files(spark, tmp_path):
    write_text(
        tmp_path / "titles" / "a.txt", ["1,First file", "2,First file", "3,First file"]
    )
    write_text(
        tmp_path / "titles" / "b.txt",
        [f"{1 + edition % 2},Edition {edition}" for edition in range(400)],
    )
    (tmp_path / "titles" / "c.txt.gz").write_bytes(gzip.compress(b"2,Last file\n"))
    with settings(spark, MANY_PARTITIONS_CONF):
        titles_df = latest_titles(
            layouts.TITLES.well_formed(read_lines(spark, str(tmp_path / "titles")))
        )
        assert rows(titles_df.select("item_id", "title")) == [
            (1, "Edition 398"),
            (2, "Last file"),
            (3, "First file"),
        ]


def test_exported_lines_round_trip_in_order(spark, tmp_path):
    lines = [f"{BYTE_ORDER_MARK}{index}\r,é" for index in range(500)] + ["", "last\r"]
    with settings(spark, MANY_PARTITIONS_CONF):
        output_dir = export_lines(
            create_numbered_lines_df(spark, lines), str(tmp_path / "lines")
        )
        assert rows(read_numbered_lines(spark, output_dir)) == list(enumerate(lines, 1))
    assert read_text(output_dir) == lines


def test_item_pair_output_is_sorted_bytewise_across_files(spark, tmp_path):
    matrix_df = spark.range(144).selectExpr(
        "id DIV 12 AS item_a", "id % 12 AS item_b", "id AS cnt"
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        write_sorted_text(
            matrix_df, layouts.MATRIX_OUTPUT_FORMAT, str(tmp_path / "matrix")
        )
    keys = [line.split("\t")[0] for line in read_text(tmp_path / "matrix")]
    assert len(list((tmp_path / "matrix").glob("part-*"))) > 1
    assert keys == sorted(keys) and keys.index("10:2") < keys.index(
        "1:10"
    ) < keys.index("1:2") < keys.index("2:1")
    assert rows(
        layouts.MATRIX.well_formed(read_lines(spark, str(tmp_path / "matrix"))).drop(
            "seq"
        )
    ) == rows(matrix_df)


def test_validation_reports_and_counts_malformed_lines_per_feed(dataset, tmp_path):
    malformed_df = dataset.run(files.validate_input_files, out_dir=str(tmp_path))
    assert_same_table(
        malformed_df.where("reason <> ''").drop("reason"),
        dataset.sql(files_sql.MALFORMED_LINES),
    )
    counts = rows(dataset.spark.read.parquet(str(tmp_path / "validation" / "counts")))
    assert [feed for feed, _, _ in counts] == sorted(
        layout.feed for layout in layouts.ALL_LAYOUTS
    )
    reported_feeds = [row[0] for row in rows(malformed_df)]
    for feed, valid_count, malformed_count in counts:
        assert (valid_count + malformed_count, malformed_count) == (
            dataset.sql(f"FROM {feed}").num_rows,
            reported_feeds.count(feed),
        )
