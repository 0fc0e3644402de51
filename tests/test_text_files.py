"""Text files of other programs: line endings, odd names, files read in many parts, watched folders."""

import os

import pytest

from keyedflow.plans import streams

FILES = {
    "a b/c+d%20é/windows.txt": b"one\r\ntwo\r\n\r\nlast\r",
    "long#1.txt": b"".join(b"line %d\r\n" % n for n in range(60)),
    "empty.txt": b"",
    "blank.txt": b"\n\n",
    "open end.txt": b" x\t\n\xc3\xa9 \r\r\ny",
}


def put(folder, files):
    for name, data in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as file:
            file.write(data)


def plain_lines(files):
    for name, data in files.items():
        *ended, last = data.decode().split("\n")
        found = [line.removesuffix("\r") for line in ended] + ([last] if last else [])
        yield from ((name, number, line) for number, line in enumerate(found, 1))


@pytest.fixture
def small_parts(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(name) for name in names]
    spark.conf.set(names[0], "40")
    spark.conf.set(names[1], "1")
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def test_watched_folder_across_a_restart(spark, tmp_path):
    landing, out = tmp_path / "landing", f"{tmp_path}/out"
    parts = [{"1.txt": b"a\nb", "2.txt": b""}, {"3.txt": b"c\r\n\n"}]
    for part in parts:
        put(landing, part)
        found = streams.watch_text_folder(spark, str(landing), out_dir=out, max_files_per_trigger=1).collect()
    assert sorted(map(tuple, found)) == [("1.txt", 1, "a"), ("1.txt", 2, "b"), ("3.txt", 1, "c"), ("3.txt", 2, "")]
