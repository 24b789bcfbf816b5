"""Results folders with mixed layouts: names, columns, part files, empty runs."""

from vorona.operators.compare import identical_groups_of
from vorona.operators.label_lines import label_files, labelled_points_by_header, labels_by_header, lines_of
from vorona.operators.new_runs import check_new_runs
from vorona.operators.views import view_density

# A made-up results folder with every layout and fault that the reader must cope with.
FOLDER = {
    "a b%20+.csv": ["id,cluster", "1,0", "2,-1", "2,-1", "x,1", "3", "", "4,1.5", "99999999999999999999,1"],
    "parts.csv/part-0.csv": ["cluster,id\r", " -1 ,2\r", "\r"],
    "parts.csv/part-1.csv": ["id,x,y,z,cluster", "+1,nan,inf,0.5,0"],
    "other.csv": ["id,cluster", "1,1", "2,0"],
    "bare.csv": ["id,cluster"],
    "void/part-0.csv": ["id,cluster", "?,?"],
    "no names.csv": ["ID,cluster", "1,1"],
    "notes.txt": ["id,cluster", "1,1"],
}


def test_mixed_folder(spark):
    rows = [(path, i + 1, line) for path, lines in FOLDER.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    labels = labels_by_header(lines)
    assert sorted(map(tuple, labels.collect())) == [
        ("a b%20+", 1, 0), ("a b%20+", 2, -1), ("a b%20+", 2, -1), ("other", 1, 1), ("other", 2, 0), ("parts", 1, 0), ("parts", 2, -1)]
    groups = identical_groups_of(label_files(lines), labels).collect()
    assert sorted(map(tuple, groups)) == [(["a b%20+", "parts"], 2, 2), (["bare", "void"], 2, 0), (["other"], 1, 2)]


def test_new_runs_are_compared_with_earlier_ones(spark, tmp_path):
    """Runs in three rounds: known runs are not read again, unless a new one has their digest."""
    rows = [(path, i + 1, line) for path, lines in FOLDER.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    read = []

    def labels_of(runs):
        read.append(runs)
        return labels_by_header(lines_of(lines, runs))

    store, want = str(tmp_path / "store"), {"a b%20+": ([], 2), "bare": ([], 0), "other": ([], 2), "parts": (["a b%20+"], 2), "void": (["bare"], 0)}
    for names in (["a b%20+"], ["a b%20+", "other", "bare"], list(want), list(want)):
        got = {r["run"]: (r["same_as"], r["n_labels"]) for r in check_new_runs(spark, names, labels_of, store).collect()}
        assert got == {run: want[run] for run in names}
    assert read == [["a b%20+"], ["bare", "other"], ["parts", "void"], ["a b%20+", "parts"]]


def test_points_of_result_files(spark):
    """Only files with coordinates, only finite ones, and repeated lines of a run once."""
    files = {"a/part-0.csv": ["id,x,y,z,cluster", "1,0,0,0,0", "1,0,0,0,0", "2, 1.5 ,nan,0,0", "3,2,0,0,1"],
             "a/part-1.csv": ["cluster,z,y,x,id", "0,0,0,0,1", "1,0,0,1,4"], "b.csv": ["id,cluster", "1,0"], "c.csv": ["id,x,y,z,cluster", "7,5,5,5,-1"]}
    lines = spark.createDataFrame([(path, i + 1, line) for path, rows in files.items() for i, line in enumerate(rows)], "path string, line_no bigint, line string")
    points = labelled_points_by_header(lines)
    assert sorted(map(tuple, points.collect())) == [("a", 1, 0, 0, 0, 0), ("a", 3, 2, 0, 0, 1), ("a", 4, 1, 0, 0, 1), ("c", 7, 5, 5, 5, -1)]
    density = view_density(points, [("side", 0.0, 90.0)], bins=4, per=["run"])
    assert sorted(map(tuple, density.collect())) == [("a", "side", 0, 0, 1, 1), ("a", "side", 2, 0, 1, 1), ("a", "side", 3, 0, 0, 1), ("c", "side", 0, 0, -1, 1)]
