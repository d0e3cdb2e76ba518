"""The corpus operators against plain Python, on small made-up documents."""

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lotmark.llm import (
    aligned_lines,
    byte_bpe,
    components,
    exact_dedup,
    main_text,
    near_dedup,
    packing,
    phrase_fingerprint,
    quality_vote,
    repeated_passages,
    token_shards,
)

FOLDER = os.environ["TOKENIZER_DIR"]
# Columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, id string, row long, tie string, size double, digest string, score string"


def words(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeéß", k=draw.randint(1, 9))) for _ in range(n))


def texts():
    base = words(1, 300).split()
    near = [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in (20, 150, 280)]
    passage = words(2, 40)
    return [
        None, "", " \n\t ", "one two", "ONE two", "a b c d e f", words(3, 4000), " ".join(base), *near,
        f"{words(4, 30)}\n{passage}\n{words(5, 30)}", f"{words(6, 30)}\n{passage}\n{words(7, 9)}",
        "na " * 200, "don't  stop\r\n\x1c日本語 <|endoftext|> 👩‍👩‍👧", words(8, 60), words(8, 60), words(8, 60), None,
    ]  # fmt: off


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(texts()))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1, None, 0.5, "d", "s") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null and repeated ids, repeated rows."""
    some = [(None, "x y"), (None, "x y"), (None, None), (7, "x y"), (7, "x y"), (7, words(9, 50)), (3, words(9, 50))]
    return spark.createDataFrame([(i, t, "x", 1, None, 0.5, "d", "s") for i, t in some], SCHEMA)


def encoded(name, rows, end):
    tokenizer = Tokenizer.from_file(f"{FOLDER}/{name}")
    tokenizer.encode_special_tokens = True
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, end] for i, t in rows}


def test_shards_hold_all_ids_in_order(spark, docs, rows, none, odd, tmp_path):
    tokenizer = f"{FOLDER}/{token_shards.TOKENIZER_FILE}"
    token_shards.write_shards(docs, f"{tmp_path}/a", tokenizer)
    found = token_shards.read_shards(spark, f"{tmp_path}/a").orderBy("doc_id").collect()
    expected, start = encoded(token_shards.TOKENIZER_FILE, rows, token_shards.END_ID), 0
    assert [r.doc_id for r in found] == sorted(expected)
    for r in found:
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, expected[r.doc_id])
        start += r.n_tokens
    for i, (df, n) in enumerate(((none, 0), (odd, 7))):
        token_shards.write_shards(df, f"{tmp_path}/{i}", tokenizer)
        assert token_shards.read_shards(spark, f"{tmp_path}/{i}").count() == n


def test_elias_fano_selects_any_value():
    draw = np.random.default_rng(0)
    for n, top in ((0, 1), (1, 0), (1000, 10**6), (5000, 100), (3000, 2**50)):
        values = np.sort(draw.integers(0, top + 1, n))
        stored = token_shards.EliasFano(token_shards.EliasFano.encode(values))
        assert (stored.values() == values).all()
        assert all(stored.select(i) == values[i] for i in range(0, n, 97))


def test_exact_copies(docs, rows, none, odd):
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.mark_duplicates(docs).collect()}
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    assert found == {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {max(g) for g in groups.values()}
    assert exact_dedup.mark_duplicates(none).count() == exact_dedup.drop_duplicates(none).count() == 0
    left = exact_dedup.drop_duplicates(odd).collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in left) == sorted([(-1, ""), (7, "x y"), (7, words(9, 50))])


def test_near_copies(docs, rows, none, odd):
    sets = {}
    for i, t in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(found[k : k + 5]) for k in range(max(len(found) - 4, min(len(found), 1)))}
    above = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    above[a] = above[b] = min(above[a], above[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs).collect()}
    assert found == {i: (len(s), above[i]) for i, s in sets.items()}
    assert near_dedup.near_duplicates(none).count() == 0
    assert near_dedup.near_duplicates(odd).count() == 7


def test_near_copies_edited_on_their_own(spark):
    draw = random.Random(5)
    base = words(30, 200).split()
    # Made-up edits: four words far from each other are replaced in every copy.
    copies = [list(base) for _ in range(1500)]
    for n, copy in enumerate(copies):
        for part in range(4):
            copy[50 * part + draw.randrange(5, 45)] = f"edit{n}x{part}"
    frame = spark.createDataFrame([*((i, " ".join(c)) for i, c in enumerate([*copies, base]))], "doc_id long, text string")
    found = near_dedup.near_duplicates(frame.repartition(8)).collect()
    assert {r.component_id for r in found} == {0}


def test_blocks_of_a_bucket_miss_no_pair(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 900)
    # Pairs of alike texts, all in one bucket whose first node is like none of them.
    rows = [(2 * i + k, f"{words(40 + i, 60)} end{k}") for i in range(12) for k in range(2)]
    texts = spark.createDataFrame(rows, "node long, text string")
    nodes = texts.select("node", F.col("node").alias("root"), F.lit(57).cast("long").alias("size"))
    members = nodes.select(F.lit(1).cast("long").alias("bucket"), "node", F.lit(-1).cast("long").alias("first"))
    found = near_dedup.remaining_links(members, nodes, texts, 0.75).collect()
    assert {(min(r), max(r)) for r in found} == {(2 * i, 2 * i + 1) for i in range(12)}


def test_components_of_small_and_large_graphs_agree(spark, monkeypatch):
    edges = spark.createDataFrame([(i, i + 3) for i in range(0, 60, 2)] + [(100, 99), (5, 5)], "a long, b long")
    small = sorted(components.connected_components(edges).collect())
    monkeypatch.setattr(components, "SMALL_GRAPH", 0)
    assert sorted(components.connected_components(edges).collect()) == small


def test_main_text_of_pages(spark):
    page = (
        "<html><head><title>t</title></head><body><nav><a href=x>menu</a></nav><article><h1>Head &amp;amp; tail</h1>"
        "<p>First <b>part</b>\n of it.<br></p><div class='ad'>Buy <div>now</div></div><p>Caf&eacute;&nbsp;x</p>"
        "<section id=comments><p>Reader says</p></section></article><footer>&copy; us</footer></body></html>"
    )
    plain = f"<body><ul><li><a href=x>Home</a></li></ul><div></div><p>{'long text ' * 20}</p><p>End.</p>"
    frame = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, plain), (5, "<p>cut <b")], "page_id long, html string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(frame).collect()}
    assert found[1] == "Head &amp; tail\nFirst part of it.\nCafé x"
    assert found[2] == found[3] == ""
    assert found[4] == ("long text " * 20).strip() + "\nEnd."
    assert found[5].startswith("cut")
    pause = plain.replace("<p>End.", "<div class=ad>Buy</div><p>End.")
    assert main_text.main_text(pause) == found[4]


def test_main_text_of_odd_markup():
    long = "long text " * 20
    cases = {
        "<p class=o'brien>Hello</p>": "Hello",
        "<article><p title='a>b' class=\"x\">One</p><p class='it's>Two</p></article>": "One\nTwo",
        "<article><p>One</p><div class='share-price'>Two</div><p id=search-results>Three</p></article>": "One\nTwo\nThree",
        "<article><p>One</p><div class='x share_buttons'>Two</div><p id=cookie-box>Three</p></article>": "One",
        f"<main><p>One</p></main><main><nav>Menu</main><main><p>{long}</p></main>": f"One\n{long.strip()}",
        "<article><p>One</p><div class=ad><div>Two</div><p>Three</div>Four</article>": "One\nFour",
        "<p>One <b": "One",
        "<p>1 < 2 & 3 > 2</p>": "1 < 2 & 3 > 2",
        "<p " + "a=\"b\" c='d' " * 3000: "",
    }
    for page, text in cases.items():
        assert main_text.main_text(page) == text


def test_aligned_lines_leave_the_earlier_document(docs, rows, none, odd):
    found = {r.doc_id: r for r in aligned_lines.remove_aligned_lines(docs).collect()}
    assert found[11].text == rows[11][1]
    assert found[12].text == "\n".join((words(6, 30), words(7, 9))) and found[12].n_removed == 1
    assert found[17].text == "" and found[0].text == ""
    assert aligned_lines.aligned([1, 2, 3, 9, 4], [8, 1, 2, 3, 4, 7]) == [(0, 1, 3), (4, 4, 1)]
    assert aligned_lines.remove_aligned_lines(none).count() == 0
    assert aligned_lines.remove_aligned_lines(odd).count() == 7


def test_shared_lines_go_whichever_earlier_document_holds_them(spark):
    line, left, right = "a line of more than forty characters, shared", "twenty-four characters a", "twenty-four characters b"
    texts = [
        f"{line}\none\n{line}", f"two\n{line}", f"three\n{line}",
        f"{left}\nfour", f"{right}\nfive", f"{left}\n{right}\nsix", f"{left}\n{right}\nseven",
    ]  # fmt: off
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in aligned_lines.remove_aligned_lines(frame).collect()}
    assert found == dict(enumerate(texts)) | {2: "three", 6: "seven"}


def test_quality_votes_on_held_out_labels(spark, none):
    good = [(i, words(i, 80)) for i in range(200)]
    poor = [(i, words(i, 80).upper().replace(" ", "!! ")) for i in range(200, 400)]
    frame = spark.createDataFrame([*good, *poor, (400, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(400)], "doc_id long, quality int")
    voters = quality_vote.fit(frame, labels)
    found = quality_vote.score_documents(frame, voters).collect()
    held = [r for r in found if r.doc_id < 400 and zlib.crc32(str(r.doc_id).encode()) % 3 == 1]
    assert sum((r.score >= 0.5) == (r.doc_id < 200) for r in held) > 0.98 * len(held)
    assert all(0 <= r.score <= 1 for r in found)
    assert quality_vote.score_documents(none, voters).count() == 0
    assert found[-1].score == 0
    marked = labels.unionAll(spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(500, 540)], labels.schema))
    blank = frame.unionAll(spark.createDataFrame([(i, "") for i in range(500, 540)], frame.schema))
    learnt = [i % 4 > 0 for i in range(500, 540) if zlib.crc32(str(i).encode()) % 3 != 1]
    for order in ("doc_id", "-doc_id"):
        again = quality_vote.fit(blank, marked.orderBy(F.expr(order)))
        scores = {r.score for r in quality_vote.score_documents(blank, again).where("coalesce(text, '') = ''").collect()}
        assert len(scores) == 1 and abs(scores.pop() - np.mean(learnt)) < 1e-6
    unlabelled = quality_vote.fit(frame, labels.limit(0))
    assert {r.score for r in quality_vote.score_documents(frame, unlabelled).collect()} == {0.5}


def test_packing_loses_nothing(docs, rows, none, odd):
    tokenizer = f"{FOLDER}/{packing.TOKENIZER_FILE}"
    expected = encoded(packing.TOKENIZER_FILE, rows, packing.END_ID)
    found = packing.pack_documents(docs, tokenizer, capacity=64).collect()
    sequences, parts = {}, {}
    for r in sorted(found, key=lambda r: (r.doc_id, r.start)):
        parts.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert parts == expected
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack_documents(none, tokenizer).count() == 0
    assert packing.pack_documents(odd, tokenizer).select("doc_id").count() == 7
    lengths = [random.Random(1).randint(1, 3000) for _ in range(500)]
    assert len(packing.pack(lengths)) <= sum(lengths) / 1024 * 1.01 + 1


def test_bytes_come_back_and_ids_match_the_ranks(docs, rows, none):
    path = f"{FOLDER}/{byte_bpe.RANKS_FILE}"
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    known = tiktoken.Encoding("own", pat_str=byte_bpe.PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
    found = {r.doc_id: r for r in byte_bpe.decode(byte_bpe.encode(docs, path), path).collect()}
    for i, t in rows:
        assert found[i].token_ids == known.encode_ordinary(t or "")
        assert bytes(found[i].decoded) == (t or "").encode()
    assert byte_bpe.decode(byte_bpe.encode(none, path), path).count() == 0


def test_repeated_passages_go_from_later_places(docs, rows, none, odd):
    seen, expected = set(), {}
    for i, t in rows:
        raw = (t or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 99):
            window = raw[at : at + 100]
            if window in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(window)
        expected[i] = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
    found = {r.row.doc_id: r for r in repeated_passages.remove_repeats(docs).collect()}
    assert {i: bytes(r.kept) for i, r in found.items()} == expected
    assert all(r.n_bytes - len(r.kept) == sum(s.length for s in r.spans) for r in found.values())
    assert repeated_passages.remove_repeats(none).count() == 0
    assert repeated_passages.remove_repeats(odd).count() == 7
    assert repeated_passages.rewrite(docs).columns == docs.columns


def test_repeats_at_anchors_with_many_segments(spark, monkeypatch):
    passage = words(2, 60)
    texts = [(i, f"{words(100 + i, 20)} {passage} {words(200 + i % 7, 20)}") for i in range(40)]
    frame = spark.createDataFrame([*texts, (None, passage), (50, "na " * 200)], "doc_id long, text string")
    few = sorted(repeated_passages.remove_repeats(frame).collect(), key=str)
    monkeypatch.setattr(repeated_passages, "MOST_TEXTS", 1)
    # No segments are left to be indexed in one task.
    indexed = []
    index = repeated_passages.variant_repeats
    monkeypatch.setattr(repeated_passages, "variant_repeats", lambda rows: indexed.append(rows.count()) or index(rows))
    assert sorted(repeated_passages.remove_repeats(frame).collect(), key=str) == few
    assert indexed == [0] and sum(len(row.spans) for row in few) >= 40


def test_fingerprints_follow_edits(docs, rows, none, odd):
    found = {r.doc_id: r for r in phrase_fingerprint.compare_edits(docs).collect()}
    assert len(found) == len(rows)
    for i, t in rows:
        t, following = t or "", rows[i - 1][1] or ""
        half = len(t) // 2
        changed = t[: len(t) - half] + following[:half]
        assert found[i].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
    assert found[15].fingerprint == found[16].fingerprint and found[16].near_next == 1
    assert found[6].near_edited > 0.2 > 0.05 > found[6].near_next
    assert phrase_fingerprint.compare_edits(none).count() == 0
    assert phrase_fingerprint.compare_edits(odd).count() == 7
