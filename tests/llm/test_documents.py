"""Operators on documents against brute-force versions, on small texts made up for the tests."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from shoplens.llm import grammar_tokens, positional_index, pseudonyms, repeated_windows, simhash_groups
from shoplens.session import run_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, `_id` string, slot string, fingerprint string"


def corpus(seed=1, n=60):
    rng = random.Random(seed)
    words = ["Ab", "ça", "de,", "la", "x9", "the", "ÉTÉ", "o'k", "z" * 30]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 90))) for _ in range(n)]
    texts += [texts[3], texts[3] + " la", None, None, "", " \t\n ", "de,", "lone blank", "la " * 9000]
    texts.append(texts[5] + "\n" + texts[6])
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "x", "y", "z", "f") for i, t in enumerate(texts)]
    return rows + [rows[7], (None, texts[8], None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def order(doc_id):
    return -1 if doc_id is None else doc_id


def test_repeated_passages_match_brute_force(docs, nothing):
    first, rows = {}, []
    for doc_id, text in sorted({r[:2] for r in corpus()}, key=lambda r: (order(r[0]), r[1] or "")):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        rows.append((doc_id, words))
        for i in range(len(words) - 19):
            place = (order(doc_id), i)
            first[tuple(words[i:i + 20])] = min(first.get(tuple(words[i:i + 20]), place), place)
    want = {}
    for doc_id, words in rows:
        keep = [True] * len(words)
        for i in range(len(words) - 19):
            if first[tuple(words[i:i + 20])] < (order(doc_id), i):
                keep[i:i + 20] = [False] * 20
        want[doc_id] = (len(words), " ".join(w for w, k in zip(words, keep) if k))
    got = repeated_windows.without_repeats(docs).collect()
    assert len(got) == len(corpus())
    assert {r.doc_id: (r.n_words, r.kept_text) for r in got} == want
    assert repeated_windows.without_repeats(nothing).count() == 0


def test_words_have_one_hash_wherever_they_stand():
    rng = random.Random(3)
    words = [bytes(rng.choice(b"abAB01\x00\xc3\xa9") for _ in range(rng.randint(1, 9))) for _ in range(60_000)]
    words += [b"x" * 70_000, b"x" * 70_001, b"y" + b"x" * 70_000] + words[:5_000]
    text = b"\n " + b"".join(w + rng.choice([b" ", b"\t", b"\r\n", b"\x0b\x0c"]) for w in words)
    starts, ends, codes = repeated_windows.words_in(text)
    assert [text[a:b] for a, b in zip(starts.tolist(), ends.tolist())] == text.split() == words
    assert len(set(codes.tolist())) == len(set(words)) == len(set(zip(words, codes.tolist())))
    assert all(len(x) == 0 for blank in (b"", b" \n") for x in repeated_windows.words_in(blank))


def test_windows_around_a_common_line_are_spread_over_buckets(spark, monkeypatch):
    rng = random.Random(2)
    line = " ".join(f"common{i}" for i in range(12))
    own = lambda: " ".join(str(rng.random()) for _ in range(12))
    texts = [f"{own()} {line} {own()}" for _ in range(400)]
    texts += [texts[7], f"{own()} {texts[9]}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    want = sorted(map(str, repeated_windows.without_repeats(docs).collect()))
    monkeypatch.setattr(repeated_windows, "BUCKET_BYTES", 10_000)
    monkeypatch.setattr(repeated_windows, "HOT_WINDOWS", 200)
    monkeypatch.setattr(repeated_windows, "SAMPLE", 4)
    sizes = {}
    for r in repeated_windows.packed_windows(docs).filter("counts is not null").collect():
        sizes[r.bucket] = sizes.get(r.bucket, 0) + int(np.frombuffer(r.counts, np.int32).sum())
    assert max(sizes.values()) < 3 * sum(sizes.values()) / len(sizes)
    got = repeated_windows.without_repeats(docs).collect()
    assert sorted(map(str, got)) == want
    assert {r.doc_id for r in got if r.n_removed} == {400, 401}


def test_fingerprint_groups_match_brute_force(spark, docs, nothing):
    got = simhash_groups.near_duplicate_groups(docs).collect()
    prints = {(r.doc_id, r.row_key): r.fingerprint & (1 << 64) - 1 for r in got}
    group = {k: {k} for k in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] is not group[b]:
                group[a] |= group[b]
                for k in group[b]:
                    group[k] = group[a]
    for r in got:
        ids = [i for i, _ in group[r.doc_id, r.row_key] if i is not None]
        assert r.component_id == min(ids, default=None)
    assert prints[63, next(k for i, k in prints if i == 63)] == 0
    kept = simhash_groups.first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({id(g) for g in group.values()})
    assert simhash_groups.near_duplicate_groups(nothing).count() == 0


def test_groups_that_share_an_id_or_have_none_keep_a_document_each(spark):
    rng = random.Random(8)
    texts = [" ".join(str(rng.random()) for _ in range(30)) for _ in range(8)]
    rows = [(None, t) for t in texts[:4]] + [(1, t) for t in texts[4:]] + [(2, texts[4]), (None, texts[5]), (None, texts[0])]
    kept = simhash_groups.first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, kept)) == sorted(str(r) for r in spark.createDataFrame(rows[:8], "doc_id long, text string").collect())


def test_fingerprint_of_short_text():
    want = xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash_groups.fingerprint(b"Two  WORDS") == want


def test_golay_words_within_two_bits_share_a_codeword():
    rng = np.random.default_rng(3)
    words = rng.integers(0, 1 << 23, 3000)
    flips = (1 << rng.integers(0, 23, 3000)) | (1 << rng.integers(0, 23, 3000))
    a, b = simhash_groups.near_codewords(words), simhash_groups.near_codewords(words ^ flips)
    assert all(set(x[x >= 0]) & set(y[y >= 0]) for x, y in zip(a, b))


def test_many_close_fingerprints_are_linked_without_pairs(spark):
    rng = random.Random(5)
    centre = rng.getrandbits(63)
    close = {centre} | {centre ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for _ in range(900)}
    far = {rng.getrandbits(63) for _ in range(50)}
    prints = spark.createDataFrame([(p,) for p in close | far], "fingerprint long")
    links = simhash_groups.link_fingerprints(prints).collect()
    assert all((r.a ^ r.b).bit_count() <= 2 for r in links)
    groups = simhash_groups.connected_components(spark.createDataFrame(links)).collect()
    assert {r.node for r in groups if r.component == min(close)} == close


def test_benchmark_passages_match_brute_force(spark, docs, nothing):
    texts = {r[0]: r[1] for r in corpus() if r[0] is not None}
    items = [(1, " ".join(texts[2].split()[3:25])), (2, "DE LA, the"), (2, "unseen"), (None, "x9 x9 the"), (4, None), (5, "..."), (6, texts[9])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or ""))
    for r in positional_index.contamination(docs, benchmark).filter("doc_id is not null").collect():
        words, found = split(texts[r.doc_id]), set()
        hit = [False] * len(words)
        for item, text in items:
            w = split(text)
            for window in [w[i:i + 13] for i in range(max(1, len(w) - 12))] if w else []:
                for i in range(len(words) - len(window) + 1):
                    if words[i:i + len(window)] == window:
                        hit[i:i + len(window)] = [True] * len(window)
                        found.add("null" if item is None else str(item))
        assert (r.n_words, r.n_hit, r["items"]) == (len(words), sum(hit), sorted(found))
        assert r.contaminated == (sum(hit) > 0 and 20 * sum(hit) >= len(words))
    assert positional_index.without_contaminated(docs, benchmark).columns == docs.columns
    assert positional_index.contamination(nothing, benchmark).count() == 0
    assert positional_index.contamination(docs, benchmark.limit(0)).filter("n_hit > 0").count() == 0


def test_words_near_each_other(spark):
    docs = spark.createDataFrame([(1, "red a b blue"), (2, "red"), (3, "blue c red")], "doc_id long, text string").coalesce(1)
    row = positional_index.build_index(docs).collect()[0].asDict()
    segment = positional_index.Segment(row)
    assert len(segment.near((b"red", b"blue"), 3)) == 2
    assert len(segment.near((b"red", b"blue"), 2)) == 1


def test_token_files_round_trip(spark, docs, nothing):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    tokenizer = Tokenizer.from_str(definition)
    path = run_folder(spark, "test-tokens")
    grammar_tokens.write_tokens(docs, definition, path, end=2)
    rows = sorted(grammar_tokens.token_digests(spark, path).collect(), key=lambda r: r.start)
    assert [order(r.doc_id) for r in rows] == sorted(order(r[0]) for r in corpus())
    texts, start = {r[0]: r[1] for r in corpus()}, 0
    for r in rows:
        ids = np.array(tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [2], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    empty = run_folder(spark, "test-tokens")
    grammar_tokens.write_tokens(nothing, definition, empty, end=2)
    assert grammar_tokens.token_digests(spark, empty).count() == 0


def test_every_character_before_punctuation_gets_the_ids_of_the_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    characters = [chr(c) for c in range(1, 0x20000) if chr(c).isprintable() or chr(c).isspace()]
    texts = [f"{c}. H{c}, a{c}\"x {c}A!\n{''.join(characters[i:i + 3])}?" for i, c in enumerate(characters)]
    tokenizer = grammar_tokens.WordEncoder(definition)
    ids, ends = tokenizer.encode(pa.array(texts), end=2)
    got = [x.tolist() for x in np.split(ids, ends)[:-1]]
    want = [e.ids + [2] for e in tokenizer.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [t for t, a, b in zip(texts, got, want) if a != b] == []


def test_words_of_small_letters_get_the_ids_of_the_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = grammar_tokens.WordEncoder(f.read())
    letters, rng = list(grammar_tokens._SMALL_LETTERS), np.random.default_rng(2)
    words = letters + ["".join(rng.choice(letters, n)) for n in rng.integers(2, 30, 3000)]
    ids, ends = tokenizer.encode(pa.array(words), end=2)
    want = [e.ids + [2] for e in tokenizer.tokenizer.encode_batch(words, add_special_tokens=False)]
    assert [x.tolist() for x in np.split(ids, ends)[:-1]] == want


def test_pairs_at_every_position_are_counted():
    # The pair (1, 2) stands only at places that are no multiple of four.
    ids = np.arange(10, 4010, dtype="<u4")
    ids[1::40], ids[2::40] = 1, 2
    row = grammar_tokens.compress(ids)
    assert np.frombuffer(row["pairs"], "<u4").reshape(-1, 2).tolist() == [[1, 2]]
    assert (grammar_tokens.Block(row).ids(0, len(ids)) == ids).all()


def test_any_range_of_a_token_block_can_be_decoded():
    rng = np.random.default_rng(1)
    ids = np.concatenate([np.tile(rng.integers(0, 50_000, 40), 60), np.zeros(300, int), rng.integers(0, 60, 4000)]).astype("<u4")
    row = grammar_tokens.compress(ids)
    assert len(row["symbols"]) < row["symbol_bytes"] * len(ids) * 0.8
    block = grammar_tokens.Block(row)
    for a, b in [(0, len(ids)), (0, 0), (17, 18), (39, 2500), (2399, 2702), (len(ids) - 1, len(ids))]:
        assert (block.ids(a, b) == ids[a:b]).all()


def test_pseudonyms_keep_formats_and_links(spark, nothing):
    # All values are made up for this test.
    text = ("mail Ann.7@mail.example.com card 4111 1111 1111 1111, 4111111111111112 no card; host 10.0.0.256 10.0.0.25. "
            "born 1987-05-23 or 31.02.2001, iban DE89 3704 0044 0532 0130 00 call +1 (212) 555-0101 id 078-05-1120 v1.2.3")
    rows = [(1, text, "a"), (2, text.upper(), "b"), (3, None, None), (4, "", ""), (5, "nothing 12 here", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_replaced string")
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(docs, "k").collect()}
    new = got[1].text
    assert got[1].n_replaced == 7 and len(got) == 5
    for old in ("Ann.7@", "4111 1111 1111 1111", "10.0.0.25.", "1987-05-23", "3704 0044", "555-0101", "078-05-1120"):
        assert old not in new
    for same in ("4111111111111112 no card", "10.0.0.256", "31.02.2001", "v1.2.3", "@mail.example.com"):
        assert same in new
    card = re.search(r"card (4[0-9 ]{18})", new).group(1).replace(" ", "")
    digits = [int(c) for c in card[::-1]]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    iban = re.search(r"DE[0-9]{2}(?: [0-9]{2,4}){5}", new).group().replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    assert got[2].text == new.upper()
    assert (got[3].text, got[4].text, got[5].text) == (None, "", "nothing 12 here")
    assert pseudonyms.pseudonymise(nothing, "k").count() == 0


def test_no_two_dates_share_a_pseudonym(spark):
    days = spark.range(73_049).select(F.date_add(F.to_date(F.lit("1900-01-01")), F.col("id").cast("int")).alias("d"))
    texts = days.select(F.explode(F.array(*[F.date_format("d", f) for f in ("MM/dd/yyyy", "dd/MM/yyyy")])).alias("text")).distinct()
    new = pseudonyms.pseudonymise(texts.repartition(8), "k")
    found = new.agg(F.count_distinct("text"), F.count_if(F.col("n_replaced") == 1), F.count(F.lit(1)),
                    F.count_if(F.coalesce(F.try_to_date("text", "MM/dd/yyyy"), F.try_to_date("text", "dd/MM/yyyy")).isNull())).first()
    assert found[0] == found[2] and found[1] > found[2] - 10 and found[3] == 0


def test_written_forms_of_a_number_share_a_pseudonym_and_keys_are_found(spark):
    # Made-up numbers, and a made-up key without two digits side by side.
    forms = ["+1 (212) 555-0101", "+12125550101", "+1 212 555 0101", "+1-212-555-0101", "+1.212.555.0101"]
    rows = [*forms, "a1b" * 11, "+4930123456", "+49 30 123456"]
    got = [r.text for r in pseudonyms.pseudonymise(spark.createDataFrame([(t,) for t in rows], "text string"), "k").collect()]
    assert len({re.sub("[^0-9]", "", t) for t in got[:5]}) == 1 and got[0] != forms[0]
    assert all(re.sub("[0-9]", "0", a) == re.sub("[0-9]", "0", b) and a.startswith("+1") for a, b in zip(got, forms))
    assert got[5] != rows[5]


def test_very_long_texts_and_repeated_rows_get_pseudonyms(spark):
    text = "word 12 " * 60_000 + "+12125550101"
    got = pseudonyms.pseudonymise(spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string"), "k").collect()
    assert got[0] == got[1] and got[0].text[:-12] == text[:-12] and got[0].text != text


def test_words_near_each_other_match_brute_force(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice("abcdefgh") for _ in range(rng.randint(0, 40))) for _ in range(80)] + [None, "", "A, B!", "a " * 9000 + "h b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    index = positional_index.build_index(docs)
    queries = {"two": "b A", "three": "h, c a", "none": "", "unknown": "a zz", "one": "g"}
    words = [re.findall("[a-z]+", (t or "").lower()) for t in texts]
    want = []
    for item, query in queries.items():
        terms = sorted(set(re.findall("[a-z]+", query.lower())))
        rarest = min(terms, key=lambda t: sum(w.count(t) for w in words), default=None)
        want += [(d, item, i) for d, w in enumerate(words) for i, x in enumerate(w)
                 if x == rarest and all(t in w[max(0, i - 3):i + 4] for t in terms)]
    got = positional_index.find_near(index, queries, 3).select("doc_id", "item", "place").collect()
    assert want and sorted(map(tuple, got)) == sorted(want)
