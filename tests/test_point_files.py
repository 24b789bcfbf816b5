"""Strict point-file rules, file-order line numbers and label folders."""

import os

import numpy as np
import pytest
from vorona.operators.positions import with_positions
from vorona.sources.label_files import read_label_folder


def lines_frame(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


# Made-up point files with every kind of faulty line the loader must refuse.
FILES = {
    "a.csv": ["x,y,z", "1,2,3", "1,2", "", "a,2,3", "1,,3", "1,2,3,4", "1.5abc,1,1",
              "1.5d,1,1", "5-LOW,1,1", "0x1A,1,1", "1_000,1,1", " 2 ,\t3\t,4", "nan,INF,-Infinity",
              "1e5,.5,+7.", "4,5,6\r"],
    "b.csv": ["f0,f1,f2,f3,f4", "1,2,3,4,5", "1,2,3", "   "],
    "c.csv": ["x, y , z"],
}


def test_positions_are_gapless_and_ordered(spark):
    df = spark.createDataFrame([(i % 17, i) for i in range(500)], "k int, v int")
    got = with_positions(df, ["k", "v"]).orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(500))
    assert [(r.k, r.v) for r in got] == sorted((i % 17, i) for i in range(500))


def test_label_folder_by_header_name(spark, tmp_path):
    folder = tmp_path / "runs"
    folder.mkdir()
    (folder / "alpha.csv").write_text("id,cluster\n0,1\n1,2\n")
    (folder / "beta.csv").write_text("id,x,y,z,cluster\n0,0.5,0.5,0.5,1\n1,0.1,0.1,0.1,-1\n")
    (folder / "gamma.csv").write_text("cluster,id\r\n3,0\r\n\r\n")
    (folder / "notes.txt").write_text("not a run\n")
    got = sorted(tuple(r) for r in read_label_folder(spark, str(folder)).collect())
    assert got == [("alpha", 0, 1), ("alpha", 1, 2), ("beta", 0, 1), ("beta", 1, -1),
                   ("gamma", 0, 3)]
    assert not os.path.exists(folder / "_SUCCESS")


def test_label_folder_keeps_rows_with_missing_fields(spark, tmp_path):
    # made-up label files: a short line, a non-numeric label, a file without an id column
    (tmp_path / "r1.csv").write_text("id,cluster\n1,2\n3\n4,x\n")
    (tmp_path / "r2.csv").write_text("cluster,other\n5,6\n")
    got = sorted(map(tuple, read_label_folder(spark, str(tmp_path)).collect()), key=repr)
    assert got == [("r1", 1, 2), ("r1", 3, None), ("r1", 4, None), ("r2", None, 5)]


# Made-up files that a load without tolerance must stop at, and what it reports.
STOPS = {
    "fine.csv": (["x,y", "1,2", "3,4,abc\r"], (True, 2, None, None, None, None)),
    "header.csv": (["x,y"], (True, 0, None, None, None, None)),
    "bare.csv": (["", "1"], (False, 0, 1, None, "no_columns", None)),
    "short.csv": (["x,y,z", "1,2,3", "1,2"], (False, 1, 3, 2, "missing", None)),
    "comma.csv": (["x,y", "1,"], (False, 0, 2, 1, "missing", None)),
    "blank.csv": (["x,y", "1,2", "", "a,b"], (False, 1, 3, 0, "missing", None)),
    "gap.csv": (["x,y,z", "1,,3"], (False, 0, 2, 1, "not_numeric", "")),
    "text.csv": (["x,y,z", "1, b "], (False, 0, 2, 1, "not_numeric", " b ")),
}
