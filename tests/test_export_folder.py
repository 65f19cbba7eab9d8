"""Files of any name and size below a folder become the same numbered lines."""

import os

import pytest

from ridgeline.sources.export_folder import read_lines

# Made-up contents with unusual line ends, marks and blanks.
FILES = {
    "a.csv": "\ufeffid,age\r\n1,2\r\n", "deep/er/_hidden.csv": "x\n\n\ny", ".dot": "\n", "zip.gz": "not packed\n", "empty": "",
    "with space %20é.csv": ' "q"  still the same line\n', "long": "".join(f"{i}{'é' * (i % 40)}\n" for i in range(300)),
}


@pytest.mark.parametrize("chunk", [1, 7, 1 << 20])
def test_lines_do_not_depend_on_chunks(spark, scratch, chunk):
    files = {n: t for n, t in FILES.items() if chunk > 1 or n != "long"}
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        with open(f"{scratch}/{name}", "wb") as f:
            f.write(text.encode())
    want = sorted((name, i, line) for name, text in files.items() if text
                  for i, line in enumerate(text.removesuffix("\n").split("\n"), 1))
    assert sorted(map(tuple, read_lines(spark, scratch, chunk).collect())) == want


def test_folder_without_files(spark, scratch):
    assert read_lines(spark, scratch).collect() == []
