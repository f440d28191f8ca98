"""CSV files with differing headers; the texts are made up for the test."""

from sluice.sources.delivered import csv_records, read_by_own_headers


def test_lines_keep_their_text():
    text = 'a,b\n1,"x\n""y"""\n\r,2\n\n"open,1\n2'
    assert list(csv_records(text)) == [("a,b", ["a", "b"]), ('1,"x\n""y"""', ["1", 'x\n"y"']), ("\r,2", ["\r", "2"]), ("", []), ('"open,1\n2', ["open,1\n2\n"])]


def test_files_are_read_by_their_own_headers(spark):
    files = [("one", "a,b\n1,2\n3\nx,,\n ,\n"), ("two", "b,extra,a\n2,0,1\nb,extra,a"), ("none", None), ("empty", ""), ("head", "a,b\n")]
    got = read_by_own_headers(spark.createDataFrame(files, "source_file string, text string"), ["a", "b"]).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("one", "1", "2", None), ("one", None, None, "3"), ("one", None, None, "x,,"), ("one", " ", None, None),
        ("two", "1", "2", None), ("two", "a", "b", None)], key=str)
