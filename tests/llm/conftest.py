from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Made-up documents with nulls, empty and very long texts, copies, shared passages and clashing columns."""
    shared = " ".join(f"shared{i}" for i in range(60))
    plain = " ".join(f"word{i % 37}x{i % 11}" for i in range(400))
    texts = [None, "", "  \n\t ", "one", plain, plain, plain.upper(), plain + " tail", f"start {shared} end", f"other {shared} close",
             f"{shared} {shared}", "Line that repeats\nshort\nLine that repeats", "  line THAT repeats \nnew line here\nshort",
             "ñandú 中文 😀 " * 30, "a" * 5000, "x " * 70_000, "tie", "tie", "\x00 odd   marks\r\n"]
    rows = [(i, t, "en", "kept?", 7, "label") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string, lines int, label string")
