"""Shingle join, Merkle manifest and tokenizer alignment, against plain Python on small rows.

All texts are made up for the tests.
"""

import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

import plain
from cohortlab.llm import merkle, queries, shingle_join, texts, token_alignment

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


# Shingle join -------------------------------------------------------------------

def _edited(pick, words, edits):
    words = list(words)
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
    return " ".join(words)


def _similar_groups(rows, percent, size=4):
    """Number of shingles and least linked id of each row, by comparing all pairs."""
    sets = []
    for _, text in rows:
        words = plain.SPACED.findall(plain.lower_ascii(text))
        sets.append({tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    group = {k: {k} for k in range(len(rows))}
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if sets[a] and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both) and group[a] is not group[b]:
                group[a] |= group[b]
                group |= dict.fromkeys(group[b], group[a])
    return Counter((i, len(s), min((rows[m][0] for m in group[k] if rows[m][0] is not None), default=None))
                   for k, ((i, _), s) in enumerate(zip(rows, sets, strict=True)))


@pytest.mark.parametrize("percent", [85, 60])
def test_similar_texts_match_all_pairs(spark, percent):
    pick = random.Random(percent)
    rows = []
    for length in (3, 5, 12, 40, 150, 150):
        base = [f"w{pick.randrange(3000)}" for _ in range(length)]
        rows += [_edited(pick, base, pick.randrange(4 + length // 12)) for _ in range(90 if length == 150 else 12)]
    rows += [None, "", " \n ", "a b c", "A B C", "a b", "x " * 3000, "x " * 3001, "Ä b c d e", "ä b c d e"]
    rows = [(len(rows) - k, t) for k, t in enumerate(rows)] + [(None, "a b c"), (None, None), (1, "again again"), (1, "again again")]
    df = spark.createDataFrame([(i, t, "mine") for i, t in rows], "doc_id long, text string, key string")
    found = shingle_join.join_similar(df, percent=percent)
    assert found.columns == ["doc_id", "text", "key", "n_shingles", "component_id"]
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()) == _similar_groups(rows, percent)
    assert shingle_join.join_similar(df.limit(0)).count() == 0


def test_similar_texts_of_a_large_group_are_counted_in_ranges(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "COUNTED_TOGETHER", 100)
    monkeypatch.setattr(shingle_join, "SEARCHED_TOGETHER", 2)
    pick = random.Random(4)
    base = [f"w{k}" for k in range(60)]
    rows = [(k, _edited(pick, base, pick.randrange(6))) for k in range(40)]
    found = shingle_join.join_similar(spark.createDataFrame(rows, "doc_id long, text string"), keep=["doc_id"])
    assert Counter(map(tuple, found.collect())) == _similar_groups(rows, 85)


def test_similar_texts_store_no_segment_keys(spark, monkeypatch):
    stored, store = [], texts.Workspace.store
    monkeypatch.setattr(texts.Workspace, "store", lambda self, df: stored.extend(df.columns) or store(self, df))
    df = spark.createDataFrame([(1, "a b c d e"), (2, "a b c d e")], "doc_id long, text string")
    assert {r.component_id for r in shingle_join.join_similar(df).collect()} == {1}
    assert "set_id" in stored and "keys" not in stored


def test_linked_sets_share_a_segment():
    pick = np.random.default_rng(2)
    for n in [*range(1, 60), 200, 999]:
        whole = np.sort(pick.integers(0, 2**64, n, np.uint64))
        for percent in (85, 70):
            gone = pick.permutation(n)[:n - -(-n * percent // 100)]
            assert set(shingle_join.segment_keys(whole, percent)) & set(shingle_join.segment_keys(np.delete(whole, gone), percent))


def test_search_equals_counting_all_lists():
    pick = random.Random(1)
    sets = [sorted(pick.sample(range(40), pick.randint(1, 30))) for _ in range(200)]
    for percent in (50, 85):
        lists = shingle_join.InvertedLists(sets, percent)
        for query in sets[:60]:
            wanted = [k for k, s in enumerate(sets) if 100 * len(set(s) & set(query)) >= percent * len(set(s) | set(query))]
            assert list(lists.search(query)) == wanted


# Merkle manifest ------------------------------------------------------------------

def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _root(nodes):
    while len(nodes) > 1:
        nodes = [_hash(*nodes[k:k + 16]) for k in range(0, len(nodes), 16)]
    return nodes[0]


def test_manifest_proves_rows_and_finds_changes(spark):
    rows = [(i, "big", _hash(str(i))) for i in range(600)] + [(i, f"s{i % 19}", _hash(str(i))) for i in range(600, 640)]
    rows += [(None, None, _hash("x")), (None, None, _hash("x")), (7, "big", _hash("again"))]
    df = spark.createDataFrame([(*r, "mine") for r in rows], "doc_id long, source string, leaf string, place string")
    manifest = merkle.build_manifest(df)
    sources = {}
    for i, source, leaf in sorted(rows, key=lambda r: (r[1] is not None, r[1] or "", -1 if r[0] is None else r[0], r[2])):
        sources.setdefault(source, []).append(leaf)
    assert manifest.root == _root([_root(leaves) for leaves in sources.values()])
    changed = manifest.leaves.withColumn("claimed", F.when(F.col("doc_id") % 7 == 0, F.sha2("leaf", 256)).otherwise(F.col("leaf")))
    for part in (changed, changed.where("doc_id in (0, 14, 15, 300, 599, 610) or doc_id is null")):
        found = merkle.prove_rows(part, manifest, claimed="claimed").collect()
        assert len(found) == part.count()
        for r in found:
            assert (r.folded_root == manifest.root) == (r.claimed == r.leaf)
            assert merkle.fold_proof(r.leaf, r.tree, r.place, r.size, manifest.trees, r.proof) == manifest.root


def test_blocks_ask_for_as_few_nodes_as_possible():
    assert list(merkle.missing_nodes(0, 20, 1, range(20))) == []
    assert list(merkle.missing_nodes(0, 20, 2, range(16))) == [(0, 1, 1), (-1, 0, 1)]
    assert sorted(merkle.missing_nodes(0, 20, 1, [17, 18])) == [(0, 0, 16), (0, 0, 19), (0, 1, 0)]


def test_manifest_of_odd_and_no_documents(spark, tmp_path):
    rows = [(1, "Some Text", None, "a", 9), (2, None, "en", None, None), (3, "é", "fr", "a", 1), (4, "", None, None, 0)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.manifest_report(spark, str(tmp_path)).collect()}
    leaves = {i: _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, s, lang, n, t))) for i, t, lang, s, n in rows}
    roots = [_hash(leaves[2], leaves[4]), _hash(leaves[1], leaves[3])]
    assert {i: (r.leaf, r.subroot, r.root) for i, r in found.items()} == {
        i: (leaves[i], roots[i % 2], _hash(*roots)) for i in leaves}
    assert found[1].proof_sha256 == _hash(leaves[3], roots[0]) and found[4].proof_sha256 == _hash(leaves[2], roots[1])
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/empty/documents.parquet")
    assert queries.manifest_report(spark, f"{tmp_path}/empty").count() == 0


# Tokenizer alignment ----------------------------------------------------------------

def _by_hand(aligner, text):
    """Groups and links of one text, by comparing the sets of token ends."""
    sides = [side.encode([text or ""])[0] for side in (aligner.a, aligner.b)]
    tokens = [side.tokens for side in (aligner.a, aligner.b)]
    if not text or any(b"".join(t[i] for i in ids) != f" {text}".encode() for t, ids in zip(tokens, sides, strict=True)):
        return (0, 0, 0, 0, ""), {}
    ends = [np.cumsum([len(t[i]) for i in ids]).tolist() for t, ids in zip(tokens, sides, strict=True)]
    groups, start = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append([[i for i, e in zip(ids, at, strict=True) if start < e <= end] for ids, at in zip(sides, ends, strict=True)])
        start = end
    links = Counter((i, j) for a, b in groups for i in a for j in b)
    written = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
    return (*map(len, sides), len(groups), links.total(), written), links


def _pieces(first, size):
    """A tokenizer of ``first`` characters, then of ``size`` at a time; ids are the characters' number."""
    def encode(strings):
        return [[min(first, len(s) + 1), *(len(f" {s}"[k:k + size]) for k in range(first, len(s) + 1, size))] if s else []
                for s in strings]
    return token_alignment.Tokenizer(encode, [b" " * n for n in range(max(first, size) + 1)])


def test_alignment_of_long_groups_without_shared_ends():
    aligner = token_alignment.Aligner(_pieces(1, 4), _pieces(2, 2))
    strings = ["", " " * 2001, "  ", " " * 7, None]
    found = list(zip(*aligner.align([s and s.encode() for s in strings]), strict=True))
    for text, (*row, pairs, times) in zip(strings, found, strict=True):
        wanted, links = _by_hand(aligner, text)
        assert tuple(row) == wanted
        assert dict(zip(pairs.tolist(), times.tolist(), strict=True)) == {
            i * len(aligner.b.tokens) + j: n for (i, j), n in links.items()}
    assert found[1][2] == 1 and found[1][3] > 10_000


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_alignment_report_matches_plain_python(spark, tmp_path):
    from tokenizers import Tokenizer

    strings = ["Hello world, hello words", "", None, "é𝒳 日本語 🎉🎉", "<|endoftext|> </s><s> ok", "   many   spaces \t\n x ", "=" * 3001,
               "a" * 20_000, "▁ odd mark", "Hello world, hello words", "1234567 89"]
    spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(strings)], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    folder = os.environ["TOKENIZER_DIR"]
    aligner = token_alignment.Aligner(token_alignment.ranked_tokenizer(f"{folder}/byte_bpe_50k.tiktoken"),
                                      token_alignment.piece_tokenizer(f"{folder}/piece_bpe_32k.model"))
    same = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    same.encode_special_tokens = True
    assert aligner.a.encode([s or "" for s in strings]) == [
        same.encode(f" {s or ''}", add_special_tokens=False).ids for s in strings]
    wanted = [_by_hand(aligner, t) for t in strings]
    counts = Counter(pair for _, links in wanted for pair in links)
    most = {}
    for (i, _), n in counts.items():
        most[i] = max(n, most.get(i, 0))
    for r in queries.alignment_report(spark, str(tmp_path)).collect():
        (*numbers, written), links = wanted[r.doc_id]
        assert [r.n_a, r.n_b, r.n_groups, r.n_links] == numbers
        assert r.groups_sha256 == (_hash(written) if written else "")
        assert r.n_best == sum(n for pair, n in links.items() if counts[pair] == most[pair[0]])
        assert r.count_sum == sum(n * counts[pair] for pair, n in links.items())
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/empty/documents.parquet")
    assert queries.alignment_report(spark, f"{tmp_path}/empty").count() == 0
