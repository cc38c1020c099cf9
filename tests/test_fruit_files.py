"""Fruit lists in a landing folder: stored all or nothing, once, and reported with what is wrong (texts made up here)."""

from __future__ import annotations

import os

from sluice.operators.table_store import StoredTable
from sluice.plans.fruit_files import load_fruit_files

HEAD = "LIST\nname%id\n"


def test_files_are_judged_one_by_one_and_stored_once(spark, tmp_path):
    root, table = tmp_path / "landing", StoredTable(spark, str(tmp_path / "fruit"))
    load = lambda: {r["relative_path"]: (r["records"], r["fault"]) for r in load_fruit_files(spark, str(root), table).collect()}
    assert load() == {} and table.read().count() == 0  # nothing has landed yet
    (root / "a b").mkdir(parents=True)
    texts = {"a b/good+1.txt": " Fig % 1 \nKiwi%2\n", "three.txt": "Fig%1\nFig%1%x\nFig", "word.txt": "Fig%1.5\n", "gap.txt": "Fig%1\n\nKiwi%2", "none.txt": ""}
    for name, text in texts.items():
        (root / name).write_text(HEAD + text)
    (root / "empty.txt").write_text("")
    expected = {"a b/good+1.txt": (2, None), "three.txt": (0, "record 2 has 3 fields"), "word.txt": (0, "record 1 has no whole number"),
                "gap.txt": (0, "record 2 has 1 fields"), "none.txt": (0, None), "empty.txt": (0, None)}
    assert load() == expected and load() == expected  # the second load finds the files stored
    fruit = lambda: sorted((r["fruit_name"], r["fruit_id"]) for r in table.read().collect())
    assert fruit() == [("Fig", 1), ("Kiwi", 2)]
    (root / "a b/good+1.txt").write_text(HEAD + "Lime%3\n")  # a new file under an old name
    os.utime(root / "a b/good+1.txt", (2_000_000_000, 2_000_000_000))
    assert load()["a b/good+1.txt"] == (1, None) and fruit() == [("Fig", 1), ("Kiwi", 2), ("Lime", 3)]
