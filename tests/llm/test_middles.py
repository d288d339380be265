"""Fill-in-the-middle texts against a plain regular expression, and exact round trips."""

import re
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from strainscope.llm import middles


def expected(text, key):
    """The same by slicing strings at the matches of a regular expression."""
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.S)
    h = [int(sha256(f"1:{key}".encode()).hexdigest()[i:i + 8], 16) for i in (0, 8, 16, 24)]
    n = len(tokens)
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h[3] % 100 < 20:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab Z<>PSMé中\n𝄞", max_size=40), st.integers(0, 10_000))
def test_rearranged_texts_equal_slices_and_come_back(text, key):
    n, form, before, gap, out = middles.rearrange(text.encode(), f"1:{key}")
    assert (n, form, before, gap, out.decode()) == expected(text, key)
    assert middles.restore(out, form).decode() == text


def test_tables_with_odd_rows(spark):
    long = "word <b> é " * 600_000
    texts = {1: None, 2: "", 3: "a text with <S> in it", 4: long, 5: "one two three", 6: "x"}
    rows = [(i, t, "clash") for i, t in texts.items()] + [(5, "one two three", "again"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    out = middles.restored(middles.fill_in_middle(docs)).collect()
    assert len(out) == len(rows)
    for r in out:
        text = "no id" if r["doc_id"] is None else texts[r["doc_id"]] or ""
        key = "" if r["doc_id"] is None else r["doc_id"]
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == expected(text, key)
        assert r["text"] == text
    assert middles.restored(middles.fill_in_middle(docs.limit(0))).count() == 0
