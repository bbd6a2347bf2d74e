"""Text operators against plain versions, round trips and held-out accuracy, on made-up rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from courtside.llm import pieces, toxicity
from courtside.llm.embedding_links import linked_embeddings
from courtside.llm.language_model import backoff_scores
from courtside.llm.license_scan import TEMPLATES, file_licenses
from courtside.llm.near_duplicates import near_duplicates
from courtside.llm.packing import cutting_stock, encode, packed_documents, token_widths
from courtside.llm.quality_model import fit
from courtside.llm.quality_rules import ablations, apply_policy, rule_ledger
from courtside.llm.secrets import all_spans, infer, masked, secret_spans

DOCS = "doc_id long, text string, words string, lang string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, empty, null, short and long texts, and a repeated row."""
    base = words(1, 200)
    near = [" ".join([*base[:k], "new", *base[k + 1:]]) for k in range(0, 200, 20)]
    texts = [" ".join(base), " ".join(base).upper(), *near, "", None, " \n\t", "one two", "One two",
             " ".join(words(2, 30_000)), "é▁ü  漢字\x85 a b\x1c!? <|endoftext|>", "a\nb\n\na\nb c"]
    rows = [(k, t, None, "en") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], DOCS)


def test_near_duplicates_equal_a_comparison_of_all_pairs(docs):
    got = {r.doc_id: r for r in near_duplicates(docs, width=3, percent=85).collect()}
    sets = {}
    for r in docs.collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        sets[r.doc_id] = {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    assert {k: (len(sets[k]), group[k]) for k in sets} == {k: (r.n_shingles, r.component_id) for k, r in got.items()}


def test_an_empty_table_gives_no_rows(docs):
    none = docs.limit(0)
    assert near_duplicates(none).count() == rule_ledger(none).count() == packed_documents(none).count() == 0
    assert secret_spans(none, ["doc_id"]).count() == backoff_scores(none).count() == 0


def test_quality_rules_count_as_a_plain_version(docs):
    ledger = apply_policy(rule_ledger(docs), "v2")
    for r in ledger.join(docs.select("doc_id", docs.text.alias("body")).distinct(), "doc_id").collect():
        found = re.findall(r"[^\x20\x09-\x0D]+", r.body or "")
        seen = Counter(zip(found, found[1:], found[2:]))
        repeated = {i + k for i in range(len(found) - 2) if seen[tuple(found[i:i + 3])] > 1 for k in range(3)}
        assert (r.n_words, r.n_repeat_words) == (len(found), len(repeated))
    assert ledger.where("kept").count() > 0
    alone = {r.rule: r.n_only for r in ablations(ledger, "v2").collect()}
    assert alone["few_words"] > 0 and alone["many_symbols"] == 0


def test_packing_covers_every_id_once(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = sorted(packed_documents(docs).dropDuplicates(["doc_id", "start"]).collect())
    for doc, text in texts.items():
        ids, at = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"), 0
        for r in (r for r in rows if r.doc_id == doc):
            assert r.start == at and r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)


def test_words_are_tokenized_together_and_only_once():
    from tokenizers import Tokenizer

    class Counting:
        """The tokenizer, counting the texts that it gets."""
        plain, calls = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), 0

        def encode_batch_fast(self, texts, **options):
            self.calls += len(texts)
            return self.plain.encode_batch_fast(texts, **options)

    tokenizer, memory = Counting(), ({}, {})
    texts = [" ".join(words(seed, 2000)) + " 漢字 é<|endoftext|>x  \n" for seed in range(3)]
    for _ in range(2):
        got = encode(tokenizer, token_widths(tokenizer.plain), texts, *memory)
        assert got == [np.array(tokenizer.plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
        assert tokenizer.calls < 50


def test_patterns_meet_demand_with_little_waste():
    demand = np.bincount(np.random.default_rng(1).integers(1, 65, 5000), minlength=65)
    patterns, uses = cutting_stock(demand)
    assert (uses @ patterns == demand).all() and (patterns @ np.arange(65) <= 64).all()
    assert (demand * np.arange(65)).sum() > 0.98 * 64 * uses.sum()


def test_secrets_are_found_and_masked(spark):
    """Credentials made up for the test."""
    key = "AKIA" + "Q7" * 8
    text = f'é password = "{"ab12" * 5}" and {key}, token: short'
    formats = [infer(["ab12" * 5, "cd34" * 5])]
    assert all_spans(text, []) == [("assign", 2, 34), ("access", 40, 60)]
    assert all_spans("x " + "ef56" * 5, formats) == [("format", 2, 22)]
    row = masked(spark.createDataFrame([(1, text, None, "en"), (2, None, "x", None)], DOCS)).orderBy("doc_id").collect()
    assert key not in row[0].text and row[0].text.endswith(", token: short") and row[1].text is None


def test_formats_come_from_all_credentials(spark):
    """Credentials made up for the test: lower-case ones are few and sort last."""
    rng = random.Random(5)
    keys = ["".join(rng.choices("0123456789", k=20)) for _ in range(3000)]
    keys += ["".join(rng.choices("ghijkl", k=10)) + "-" + "".join(rng.choices("0123456789", k=9)) for _ in range(30)]
    rows = [(k, f"password={x}") for k, x in enumerate(keys)] + [(-1, "see hhiijjkkll-123456789 there")]
    got = secret_spans(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"]).where("doc_id = -1").first()
    assert [tuple(s) for s in got.spans] == [("format", 4, 24)]


def test_formats_come_from_whole_credentials(spark):
    """Credentials made up for the test: 150 times a letter and a digit, then capitals."""
    rng = random.Random(6)
    keys = ["".join(rng.choice("ghijkl") + rng.choice("0123456789") for _ in range(150)) + "".join(rng.choices("QRSTUV", k=20))
            for _ in range(60)]
    rows = [(k, f"password={x}") for k, x in enumerate(keys[1:])] + [(-1, f"see {keys[0]} there")]
    got = secret_spans(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"]).where("doc_id = -1").first()
    assert [tuple(s) for s in got.spans] == [("format", 4, 324)]


def test_piece_ids_give_the_text_back_from_any_chunks(docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    got: dict[int, list[int]] = {}
    for r in sorted(pieces.encoded(docs.distinct()).collect()):
        got.setdefault(r.doc_id, []).extend(r.ids)
    for r in docs.where("text is not null").collect():
        assert pieces.decode(model, got[r.doc_id]) == r.text


def test_piece_ids_are_those_of_the_model(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rng = random.Random(4)
    texts = ["the cat that he saw ate a thing", "  two  spaces ", "", " ", "漢字\x85é",
             "".join(rng.choices("etaoinshr  ,\n", k=100_000)), "".join(rng.choices("abcdefgh漢字仮名", k=100_000)),
             " " * 70_000 + "x", "ab" * 40_000]
    got: dict[int, list[int]] = {}
    for r in sorted(pieces.encoded(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()):
        got.setdefault(r.doc_id, []).extend(r.ids)
    assert [got[k] for k in range(len(texts))] == SentencePieceProcessor(model_file=path).encode(texts)


def test_embedding_links_equal_all_cosines(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 16))
    x = np.concatenate([base, base[:20] + rng.normal(0, 0.05, (20, 16)), base[:5] * 2])
    rows = [(k, [float(c) for c in v], k % 2) for k, v in enumerate(x)]
    odd = [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, rows[0][1], None)]
    got = {r.vec_id: r for r in linked_embeddings(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    same = np.arange(65)[:, None] % 2 == np.arange(65) % 2
    assert [got[k].n_links for k in range(65)] == (((unit @ unit.T >= 0.98) & same).sum(axis=1) - 1).tolist()
    assert all(got[k].n_links == 0 and got[k].kept for k in range(100, 104))


def test_licences_are_inherited_from_the_nearest_folder(spark):
    rows = [("LICENSE", "Released under the MIT License."), ("a/x.txt", None), ("a/b/y.txt", ""),
            ("a/b/COPYING", "Licensed under the Apache License, Version 2.0."), ("a/b/c/z.txt", "text")]
    got = {r.path: r.license for r in file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got["a/x.txt"] == "MIT" and got["a/b/y.txt"] == got["a/b/c/z.txt"] == "Apache-2.0"


def test_licences_are_known_by_texts_headers_and_identifiers(spark):
    bsd = TEMPLATES["BSD-3-Clause"][-1]
    texts = {
        "nc": ("Some prose.\nLicensed under CC BY-NC 4.0.\nMore prose.", "CC-BY-NC-4.0"),
        "spdx": ("# SPDX-License-Identifier: MIT\ncode", "MIT"), "apache": ("Licensed under Apache-2.0", "Apache-2.0"),
        "owner": ("Copyright 2020 Jane Doe. Released under the MIT License.", "MIT"),
        "bsd": (bsd[bsd.index("Redistribution"):], "BSD-3-Clause"), "gpl": (TEMPLATES["GPL-3.0"][-1], "GPL-3.0"),
        "other": ("Licensed under the Oak Tree Terms of 1999.", None), "isc": ("SPDX-License-Identifier: ISC", None),
        "LICENSE": ("Released under the MIT License.", "MIT"), "none": ("text", "MIT")}
    rows = [(path, text) for path, (text, _) in texts.items()]
    got = {r.path: r.license for r in file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {path: license for path, (_, license) in texts.items()}


def test_other_versions_and_denials_are_no_known_licence(spark):
    texts = {
        "Licensed under the Apache License, Version 1.1": None, "Licensed under CC BY-NC 3.0": None,
        "Released under the BSD 2-Clause License": None, "Licensed under the GNU GPL, version 1": None,
        "Licensed under the Mozilla Public License, version 1.1": None,
        "We do not accept code released under the MIT License.": None,
        "Copyright 2020 Jane Doe. Licensed under the Apache License, Version 2.0": "Apache-2.0",
        "Licensed under GPLv2": "GPL-2.0", "Released under the BSD 3-Clause License": "BSD-3-Clause"}
    texts |= {forms[-1]: license for license, forms in TEMPLATES.items() if len(forms[-1]) > 1000}
    rows = [(f"{k}/file", text) for k, text in enumerate(texts)]
    got = {r.path: r.license for r in file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert [got[path] for path, _ in rows] == list(texts.values())


def test_backoff_scores_equal_a_plain_version(spark):
    texts = {1: "a b a b", 2: "a b c", 3: "b c d"}
    got = {r.doc_id: r.log_score for r in backoff_scores(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    grams = {d: Counter(zip([None, *t.split()], t.split())) for d, t in texts.items()}
    pairs, single = sum(grams.values(), Counter()), Counter(" ".join(texts.values()).split())
    for d, own in grams.items():
        want = sum(n * np.log((pairs[g] - n) / single.get(g[0], 10) if pairs[g] > n else 0.4 * single[g[1]] / 10)
                   for g, n in own.items())
        assert got[d] == pytest.approx(want)


def test_models_learn_what_tells_labels_apart(spark):
    """Insults made up for the test."""
    rows = [(k, " ".join(words(k, 60) + (["grumblehead"] if k % 4 == 0 else [])), k % 4 == 0) for k in range(400)]
    table = spark.createDataFrame([(k, t, int(y)) for k, t, y in rows], "doc_id long, text string, label int")
    model = toxicity.train(table.where("doc_id < 300"), table.select("doc_id", "text"))
    scores = {r.doc_id: r.score for r in toxicity.score(table, model, ["doc_id"]).where("doc_id >= 300").collect()}
    assert np.mean([(scores[k] >= 0.5) == y for k, _, y in rows[300:]]) > 0.95
    x = np.random.default_rng(1).normal(size=(4500, 5))
    y = (x[:, 0] * x[:, 1] > 0).astype(float)
    assert np.mean((fit(x[:4000], y[:4000]).probabilities(x[4000:]) > 0.5) == y[4000:]) > 0.85


def test_toxicity_learns_a_pair_of_terms(spark):
    """Texts made up for the test: each term is as common in both labels, only the pair tells."""
    rows = []
    for k in range(1200):
        a, b = k % 2, k // 2 % 2
        rows.append((k, " ".join(words(k, 20) + ["grumblehead"] * a + ["villagers"] * b), int(a == b)))
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.train(table.where("doc_id < 1000"), table.select("doc_id", "text"))
    got = toxicity.score(table, model, ["doc_id", "label"]).where("doc_id >= 1000").collect()
    assert np.mean([(r.score >= 0.5) == r.label for r in got]) > 0.9


def test_backoff_scores_equal_plain_counts(docs):
    texts = {}
    for r in docs.where("text is not null").collect():
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text))
        texts.setdefault(r.doc_id, Counter()).update(zip([None, *found], found))
    pairs = sum(texts.values(), Counter())
    single = Counter()
    for (_, word), n in pairs.items():
        single[word] += n
    single[None] = total = pairs.total()
    expected = {}
    for doc, own in texts.items():
        if own:
            expected[doc] = sum(n * np.log((pairs[p] - n) / single[p[0]] if pairs[p] > n
                                           else 0.4 * single[p[1]] / total) for p, n in own.items())
    got = {r.doc_id: r.log_score for r in backoff_scores(docs).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-6 * (1 + abs(expected[k])) for k in got)


def test_an_odd_credential_does_not_make_identifiers_secrets(spark):
    """Credentials made up for the test: random ones, and one weak password."""
    rng = random.Random(8)
    letters = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    keys = ["".join(rng.choices(letters, k=24)) for _ in range(40)]
    rows = [(k, f"token={x}") for k, x in enumerate([*keys[:20], "changeme-changeme-changeme1"])]
    rows += [(-1, "order-number-2024-000017"), (-2, "123e4567-e89b-12d3-a456-426614174000"), (-3, " ".join(keys[20:]))]
    found = {r.doc_id: len(r.spans) for r in secret_spans(
        spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"]).where("doc_id < 0").collect()}
    assert found[-1] == found[-2] == 0 and found[-3] > 12
