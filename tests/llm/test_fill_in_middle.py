"""Cuts, forms and round trips of fill-in-the-middle documents, against a plain version."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from courtside.llm.fill_in_middle import fill_in_middle, restored


def plain_version(doc_id: int, text: str | None, unit: str) -> tuple:
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    texts = [None, "", "\n", "\n\n\n", "no line feed", "a\nb", "é\n漢字\n\U0001f600\r\n<", "x<P>y\nz", "<\nP>\n<S",
             "".join(rng.choice(["word ", "ü", "\n", "\x0b", " ", "漢"]) for _ in range(200_000))]
    texts += ["".join(rng.choice("ab\né漢\U0001f600<") for _ in range(rng.randrange(60))) for _ in range(200)]
    rows = [(i, t, "kept", i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, form string, extra int")


@pytest.mark.parametrize("unit", ["line", "character"])
def test_outputs_equal_a_plain_version_and_can_be_undone(docs, unit):
    made = fill_in_middle(docs, ["doc_id", "text", "form", "extra"], unit=unit)
    rows = made.withColumn("back", restored()).collect()
    assert len(rows) == docs.count() and made.columns.count("form") == 1
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_version(r.doc_id, r.text, unit)
        assert r.back == (r.text or "") and r.extra == r.doc_id


def test_rate_ids_and_empty_tables(spark, docs):
    assert {r.form for r in fill_in_middle(docs, rate=0).collect()} == {"plain"}
    assert {r.form for r in fill_in_middle(docs, suffix_first=0).collect()} == {"plain", "psm"}
    nameless = spark.createDataFrame([(None, "a\nb\n")], "doc_id long, text string")
    assert fill_in_middle(nameless).first()["form"] == "plain"
    assert fill_in_middle(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        fill_in_middle(docs, unit="page")
