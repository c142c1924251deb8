"""Corpus operators on small hand-made tables, compared with plain versions of the same rules.

All texts, names, numbers and keys here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import ipaddress
import os
import re
import string
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import decontamination, exact_dedup, line_dedup, mixing, near_dedup, quality, secret_scan, surrogates, token_store, toxicity
from skyledger.llm.textscan import find_words, slices

SCHEMA = "doc_id long, text string, source string, kept string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sentence(seed: int, words: int) -> str:
    draw = np.random.RandomState(seed)
    return " ".join("".join(draw.choice(list("abcdeéñ"), draw.randint(2, 7))) for _ in range(words))


def shout(text: str) -> str:
    """Capitals for a-z only, as the word rule folds no others."""
    return "".join(c.upper() if c.isascii() else c for c in text)


LONG = sentence(1, 300)
ROWS = [
    (1, LONG, "a", "x"),
    (2, LONG, "a", "x"),
    (3, LONG.replace(" ", "  ", 5) + " tail", "b", None),
    (4, "", None, "x"),
    (5, None, None, "x"),
    (6, "Short one.", "c", "x"),
    (7, sentence(2, 5000), "a", "x"),
    (8, sentence(3, 40) + "\n" + shout(sentence(4, 12)) + "!", "b", "x"),
    (None, "no id", "b", "x"),
    (9, "Short one.", "c", "x"),
    (9, "Short one.", "c", "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_and_windows_follow_the_word_rule():
    texts = ["One, two-THREE", "", "é2 ß", "!!", "abc"]
    for _, _, data, offsets in slices(pa.array(texts)):
        words = find_words(data, offsets)
        found = [words.data[s:e].tobytes().decode() for s, e in zip(words.starts, words.ends)]
        assert found == ["one", "two", "three", "é2", "ß", "abc"]
        assert words.counts.tolist() == [3, 0, 2, 0, 1]
        assert len(words.windows(2)[0]) == 3


def test_exact_copies_match_grouping_by_text(docs, empty):
    groups = defaultdict(list)
    for i, text, *_ in ROWS:
        groups[text or ""].append(i)
    expected = []
    for i, text, *_ in ROWS:
        ids = groups[text or ""]
        keep = max((x for x in ids if x is not None), default=None)
        expected.append((i, keep, len(ids), i == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(str, map(tuple, exact_dedup.mark_copies(docs).collect()))) == sorted(map(str, expected))
    assert exact_dedup.mark_copies(empty).count() == 0


def test_trie_splits_edges_and_merges_terminals():
    trie, texts = exact_dedup.RadixTrie(), [b"", b"abc", b"abd", b"ab", b"abc", b"x"]
    for k, text in enumerate(texts):
        trie.add(text, k, 1, larger=False)
    assert sorted(trie.drain()) == [(b"", 0, 1), (b"ab", 3, 1), (b"abc", 1, 2), (b"abd", 2, 1), (b"x", 5, 1)]


@pytest.mark.parametrize("block", [500_000, 20])
def test_contamination_matches_a_plain_search(spark, docs, block):
    words = WORD.findall(ROWS[6][1])
    items = [(1, shout(" ".join(words[100:125]))), (2, "short ONE"), (3, None), (4, "...")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.mark_contamination(docs, benchmark, block_windows=block)
    found = rows.select("doc_id", "n_words", decontamination.hit_words().alias("n"), decontamination.hit_items().alias("i")).collect()
    assert sorted((r.doc_id, r.n, r.i) for r in found if r.n) == [(6, 2, ["2"]), (7, 25, ["1"]), (9, 2, ["2"]), (9, 2, ["2"])]
    assert sorted(r.n_words for r in found) == sorted(len(WORD.findall((t or "").lower())) for _, t, *_ in ROWS)
    assert rows.count() == len(ROWS)


def test_items_that_share_a_window_are_spread_over_the_blocks(spark):
    header = sentence(12, 10)
    benchmark = spark.createDataFrame([(k, header) for k in range(60)], "item_id long, text string")
    assert decontamination.benchmark_windows(benchmark).count() == 60
    docs = spark.createDataFrame([(1, f"so {header} on")], "doc_id long, text string")
    hits = decontamination.mark_contamination(docs, benchmark, block_windows=20).first().hits
    assert sorted((h.start, h.end, int(h.item)) for h in hits) == [(1, 11, k) for k in range(60)]


def test_cut_passages_leaves_the_rest_of_the_text(spark):
    passage = sentence(5, 20)
    docs = spark.createDataFrame([(1, f"Before, {shout(passage)}! After.")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert decontamination.cut_passages(docs, benchmark).first().text == "Before, ! After."
    assert decontamination.drop_contaminated(docs, benchmark).count() == 0


def test_targets_share_the_excess_of_capped_sources(spark):
    sizes = spark.createDataFrame([("a", 10, 1), ("b", 1000, 9), (None, 400, 3)], "source string, source_size long, source_rows long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found["a"] == 20 and found["b"] == pytest.approx((2115 - 20) * 2 / 3) and found[None] == pytest.approx((2115 - 20) / 3)


def test_mix_fills_targets_and_repeats_itself(spark):
    rows = [(k, "w " * (k % 7 + 1), "ab"[k % 3 == 0]) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    mixed = mixing.mix_sources(docs)
    sums = mixed.selectExpr("source", "target", "size * epochs as taken").groupBy("source", "target").sum("taken").collect()
    assert all(abs(taken - target) <= 7 for _, target, taken in sums)
    assert sorted(mixed.collect()) == sorted(mixing.mix_sources(docs.repartition(3)).collect())
    assert mixing.sample_mix(docs).count() == mixed.groupBy().sum("epochs").first()[0]


def test_near_duplicates_group_edited_copies_only(spark, docs, empty):
    classes = {}
    for r in near_dedup.near_duplicate_classes(docs).collect():
        classes.setdefault(r.class_id, []).append(r.doc_id)
    assert sorted(classes[1]) == [1, 2, 3] and sorted(classes[6]) == [6, 9, 9] and classes[7] == [7] and sorted(classes[4]) == [4, 5]
    kept = [r.doc_id for r in near_dedup.drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == [1, 4, 6, 7, 8, None]
    assert near_dedup.drop_near_duplicates(empty).count() == 0


def test_a_long_chain_of_edits_is_one_group(spark):
    words = sentence(9, 900).split(" ")
    rows = [(k, " ".join(words[8 * k : 8 * k + 200])) for k in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.class_id for r in near_dedup.near_duplicate_classes(docs).collect()} == {0}


def test_blocks_link_exactly_the_similar_texts_of_different_parts():
    words = sentence(10, 400).split(" ")
    texts = [" ".join(words[6 * k : 6 * k + 150]) for k in range(30)]
    parts, weights = [k // 10 for k in range(30)], np.ones(2**near_dedup.SLOT_BITS, np.float32)
    asking, asked = range(10, 30), range(30)
    columns = {"asks": [True] * 20 + [False] * 30, "node": [*asking, *asked]}
    columns |= {"root": [parts[k] for k in columns["node"]], "text": [texts[k] for k in columns["node"]]}
    links = near_dedup._links_of_block(pa.table(columns), weights, 0.8).to_pylist()

    def similar(a, b):
        return near_dedup.weighted_jaccard(pa.array([texts[a]]), pa.array([texts[b]]), weights)[0] >= 0.8

    expected = {(a, parts[b]) for a in asking for b in asked if parts[a] != parts[b] and similar(a, b)}
    assert expected and {(r["a"], parts[r["b"]]) for r in links} == expected and all(similar(r["a"], r["b"]) for r in links)


def test_weighted_jaccard_equals_set_similarity_at_equal_weights():
    a, b = LONG, " ".join(LONG.split(" ")[:250])
    first, second = ({tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in (a.split(" "), b.split(" ")))
    expected = len(first & second) / len(first | second)
    weights = np.ones(2**near_dedup.SLOT_BITS, np.float32)
    assert near_dedup.weighted_jaccard(pa.array([a, ""]), pa.array([b, None]), weights).tolist() == pytest.approx([expected, 1])


def test_repeated_lines_go_from_later_documents(spark, empty):
    run, long = "one\ntwo\nthree", sentence(6, 30)
    rows = [(1, f"{run}\nfour"), (2, f"new\n\n{run}\nmore"), (3, "one\ntwo"), (4, long), (5, f"x\n{long}"), (6, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_dropped) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("new\n\nmore", 3), 3: ("one\ntwo", 0), 4: (long, 0), 5: ("x", 1), 6: (None, 0), 7: ("", 0)}
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_secrets_by_pattern_and_by_token_length(spark):
    digest = "d41d8cd98f00b204e9800998ecf8427e"
    texts = ["API_KEY = 'abc123.x' token: ab", f"see {digest.upper()}", "key Zq8vK2xWp7Lr4TnB9mYc", None, "AKIA" + "B2" * 9]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.secret_spans(docs, vocabulary).collect()}
    assert found == {0: [("assign", 0, 19)], 1: [], 2: [("random", 4, 24)], 3: [], 4: [("access", 0, 22)]}


def test_two_repeated_lines_go_if_they_have_enough_words(spark):
    first, second, short = sentence(21, 15), sentence(22, 10), sentence(23, 9)
    rows = [(1, f"{first}\n{second}\nend\n{first}\n{short}"), (2, f"a\n{first}\n\n{second}\nb"), (3, f"{first}\n{short}\nc")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_dropped) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("a\n\nb", 2), 3: (rows[2][1], 0)}
    four = spark.createDataFrame([(k, f"{first}\nx\n{short}\ny{k}") for k in (1, 2)], "doc_id long, text string")
    assert [r.n_dropped for r in line_dedup.drop_repeated_lines(four, min_lines=4).orderBy("doc_id").collect()] == [0, 3]


def without_later_copies(docs: list[list[str]], min_lines: int) -> list[list[str]]:
    """Compare every place with every earlier one, and delete what the whole common run covers outside its first copy."""
    places = [(d, k) for d, lines in enumerate(docs) for k in range(len(lines))]
    gone = set()
    for n, (d, k) in enumerate(places):
        for e, j in places[:n]:
            length = 0
            while k + length < len(docs[d]) and j + length < len(docs[e]) and docs[d][k + length] == docs[e][j + length]:
                length += 1
            if length >= min_lines:
                gone |= {(d, k + i) for i in range(length) if d != e or k + i >= j + length}
    return [[line for k, line in enumerate(lines) if (d, k) not in gone] for d, lines in enumerate(docs)]


@pytest.mark.parametrize("min_lines", [2, 3])
def test_repeated_lines_match_a_search_for_whole_common_runs(spark, min_lines):
    draw = np.random.RandomState(min_lines)
    docs = [[str(draw.randint(10**6)) if draw.rand() < 0.15 else "abcdef"[draw.randint(6)] for _ in range(draw.randint(1, 30))] for _ in range(30)]
    docs += [docs[3], docs[4] + docs[5], docs[6][4:]]
    table = spark.createDataFrame([(k, "\n".join(lines)) for k, lines in enumerate(docs)], "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(table, min_lines=min_lines).collect()}
    assert [found[k] for k in range(len(docs))] == ["\n".join(lines) for lines in without_later_copies(docs, min_lines)]


def test_copies_that_overlap_the_first_leave_it_whole(spark):
    docs = spark.createDataFrame([(1, "a\na\na\na"), (2, "b\nc\nb\nc\nb\nc"), (3, "a\na\na")], "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found == {1: "a\na\na", 2: "b\nc\nb", 3: ""}


def share_found(characters: str, length: int) -> float:
    """Of 300 random strings, the share that counts as secret in a sentence."""
    vocabulary = secret_scan._vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    draw = np.random.RandomState(length)
    texts = [f"it is {''.join(draw.choice(list(characters), length))} now" for _ in range(300)]
    return np.mean([secret_scan.find_secrets(t, vocabulary) == [(6, 6 + length, "random")] for t in texts])


def test_random_strings_of_letters_only_are_secrets():
    assert all(share_found(letters, n) > 0.9 for letters in (string.ascii_lowercase, string.ascii_uppercase) for n in (20, 30, 40))
    words = "Rechtsschutzversicherungsgesellschaften GESCHWINDIGKEITSBEGRENZUNG MULTIPLE_CHOICE_ANSWER_KEY electroencephalographically /usr/share/documentation/examples ----------------------"
    assert secret_scan.find_secrets(words, secret_scan._vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))) == []


def test_short_random_strings_are_secrets():
    assert all(share_found(string.ascii_letters + string.digits, n) > 0.95 for n in (12, 14, 16, 19))
    assert share_found(string.ascii_uppercase, 16) > 0.9
    words = "responsibility ADMINISTRATION przeciwdzialanie covid-19-vaccine 2024-01-15T10:30:00 chapter-12-notes 4111111111111111"
    assert secret_scan.find_secrets(words, secret_scan._vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))) == []


def test_surrogates_keep_type_format_and_identity(spark):
    text = "Write to ana.b7@mail.example.com or +1 (212) 555-0101, card 4111 1111 1111 1111, host 10.0.0.7. Mrs. Maria Lopez"
    docs = spark.createDataFrame([(1, text), (2, "ana.b7@mail.example.com"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "a key for this test").collect()}
    assert found[1].n_replaced == 5 and found[3].text is None
    assert found[2].text in found[1].text and "ana.b7" not in found[1].text
    assert re.sub(r"\w", "x", found[1].text[: text.index(", host")]) == re.sub(r"\w", "x", text[: text.index(", host")])
    card = re.search(r"card ([\d ]{19})", found[1].text)[1]
    assert surrogates._luhn(card.replace(" ", ""))
    assert found[1].text.split("Mrs. ")[1].split(" ")[0] in surrogates.NAMES[0]


def test_every_mention_of_a_name_gets_the_same_surrogate():
    text = "Berg left. Dr. Anna Berg Lindqvist wrote to Mr. and Mrs. Okafor; Berg's dog and OKAFOR agreed. Peter van Dahl saw Dahl on the berg."
    found, n_replaced = surrogates.replace_values(text, b"k")
    words = dict(zip(re.findall(r"\w+", text), re.findall(r"\w+", found)))
    names = ("Berg", "Anna", "Lindqvist", "Okafor", "OKAFOR", "Peter", "Dahl")
    assert n_replaced == 7 and all(name not in found for name in names)
    expected = re.sub(r"\w+", lambda w: words[w[0]] if w[0] in names else w[0], text)
    assert found == expected and words["OKAFOR"] == words["Okafor"].upper()


def test_no_value_of_any_script_is_its_own_surrogate():
    names = ["José Łukasz", "王", "王小明", "محمد علي", "דוד כהן", "राम कुमार", "สมชาย", "김민준", "Ωμέγα", "Ёлкин", "Weiß", "J", "ÉMILE", "さくら", "გიორგი"]
    for name in names:
        found, n_replaced = surrogates.replace_values(f"Dr. {name}, again {name}.", b"k")
        first, again = found.removeprefix("Dr. ").removesuffix(".").split(", again ")
        assert n_replaced and len(first) == len(name) and first != name and (first == again or len(name) == 1)
        letters = [(a, b) for a, b in zip(name, first) if a.isalpha()]
        assert all(a != b for a, b in zip(name.split(), first.split())) and all(a.isupper() == b.isupper() for a, b in letters)
    for value in ("+٩٦٦ ٥٥ ١٢٣ ٤٥٦٧", "१२३४५६७८९०", "١٠.١.٢.٣"):
        found, n_replaced = surrogates.replace_values(value, b"k")
        assert n_replaced == 1 and found != value and not re.search("[0-9]", found)


def test_accounts_dotted_phones_and_ipv6_keep_their_format():
    def changed(value: str) -> str:
        found, n_replaced = surrogates.replace_values(f"<{value}> and {value}.", b"k")
        first, again = found[1:-1].split("> and ")
        assert n_replaced == 2 and first == again != value
        return first

    for account in ("DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819"):
        found = changed(account).replace(" ", "")
        assert found[:2] == account[:2] and int("".join(str(int(c, 36)) for c in found[4:] + found[:4])) % 97 == 1
    for phone in ("555.123.4567", "1.555.123.4567", "01.23.45.67.89", "(555) 123.4567"):
        assert re.sub(r"\d", "0", changed(phone)) == re.sub(r"\d", "0", phone)
    assert changed("555.123.4567").split(".") == changed("555-123-4567").split("-")
    for address in ("2001:db8::1", "fe80::1ff:fe23:4567:890a", "2001:0db8:85a3:0000:0000:8a2e:0370:7334", "2a00:1450:4001::"):
        assert ipaddress.IPv6Address(changed(address))
    assert changed("2001:db8::1") == changed("2001:0db8:0:0:0:0:0:1")
    plain = "At 12:30:45 on 12.05.2024, std::vector a[1::2] b[::2] of version 10.15.7 cost 123.456.789"
    assert surrogates.replace_values(plain, b"k") == (plain, 0)


def test_surrogates_are_a_permutation():
    for key in (b"k", b"other"):
        for size in (1, 2, 3):
            values = [f"{k:0{size}d}" for k in range(10**size)]
            changed = [surrogates.permute_text(v, key) for v in values]
            assert sorted(changed) == values and all(a != b for a, b in zip(values, changed))


def test_token_codes_give_back_every_id():
    ids = np.concatenate([np.random.RandomState(3).randint(0, 70_000, 5000), np.arange(700)]).astype(np.uint32)
    levels = token_store.pack(ids)
    assert (token_store.unpack(levels) == ids).all() and token_store.unpack(token_store.pack(ids[:0])).size == 0
    assert all(token_store.token_at(levels, k) == ids[k] for k in range(0, len(ids), 7))


def test_token_store_equals_encoding_whole_texts(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = spark.createDataFrame([(20, "Don't  STOP<|endoftext|>\n it's 3.5% é ΣΣ!?\t.a,'b'", None, None)], SCHEMA)
    token_store.write_tokens(docs.union(odd), str(tmp_path / "store"), path, end_id=2, words_apart=True)
    rows = token_store.read_tokens(spark, str(tmp_path / "store")).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    texts = defaultdict(list)
    for i, text, *_ in [*ROWS, *odd.collect()]:
        texts[i].append(tokenizer.encode(text or "", add_special_tokens=False).ids + [2])
    for row in rows:
        assert row.start == start and token_store.unpack([r.asDict() for r in row.levels]).tolist() in texts[row.doc_id]
        start += row.n_tokens
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 5, 6, 7, 8, 9, 9, 20]


def test_single_tokens_are_read_without_decoding_documents(spark, docs, empty, tmp_path, monkeypatch):
    path, store = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), str(tmp_path / "store")
    token_store.write_tokens(docs, store, path, end_id=2, words_apart=True)
    rows = token_store.read_tokens(spark, store).orderBy("start").collect()
    expected = [(r.doc_id, int(token)) for r in rows for token in token_store.unpack([level.asDict() for level in r.levels])]
    asked = [*range(0, len(expected), 97), 0, len(expected) - 1]
    positions = spark.createDataFrame([(k,) for k in [*asked, None, -1, len(expected)]], "position long")
    monkeypatch.setattr(token_store, "unpack", None)
    found = sorted((r.position, r.doc_id, r.token) for r in token_store.tokens_at(positions, store).collect())
    assert found == sorted((k, *expected[k]) for k in asked)
    token_store.write_tokens(empty, str(tmp_path / "none"), path)
    assert token_store.tokens_at(positions, str(tmp_path / "none")).collect() == []


def test_quality_learns_to_tell_junk_from_prose(spark, empty):
    texts = [(k, sentence(k, 60) if k % 2 else " ".join([sentence(k, 2) + "!!"] * 30)) for k in range(400)]
    docs = spark.createDataFrame([*texts, (500, None), (501, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(300)], "id long, label int")
    described = quality.with_statistics(docs)
    scores = {r.id: r.score for r in quality.score_statistics(described, quality.fit(described, labels)).collect()}
    assert np.mean([(scores[k] >= 0.5) == bool(k % 2) for k in range(300, 400)]) > 0.95
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    assert quality.fit(quality.with_statistics(empty), labels) is None


def test_toxicity_learns_from_confirmed_and_unlabelled_texts(spark):
    texts = [(k, sentence(k, 40) + (" nastyword" if k % 5 == 0 else "")) for k in range(1000)]
    docs = spark.createDataFrame([*texts, (2000, None)], "doc_id long, text string")
    confirmed = docs.where("doc_id < 500 and doc_id % 10 = 0").select("doc_id")
    scores = {r.doc_id: r.score for r in toxicity.score_texts(docs, toxicity.fit(docs.where("doc_id < 700"), confirmed, 0.2)).collect()}
    assert np.mean([(scores[k] >= 0.5) == (k % 5 == 0) for k in range(700, 1000)]) > 0.95
    assert toxicity.fit(docs, confirmed.limit(0), 0.2) is None


def test_statistics_of_a_text_do_not_depend_on_its_neighbours():
    def described(*texts):
        data = np.frombuffer("".join(texts).encode(), np.uint8)
        return quality.text_statistics(data, np.cumsum([0, *(len(t.encode()) for t in texts)]))

    assert (described("Hi!", "!next one", "")[0] == described("Hi!")[0]).all()


def test_known_digests_and_paths_are_no_secrets_and_spans_are_walked_once():
    """All digests are made up."""
    vocabulary = secret_scan._vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    draw = np.random.RandomState(3)
    digest = "".join(draw.choice(list(string.ascii_letters + string.digits), 43)) + "="
    assert secret_scan.find_secrets(f'integrity="sha256-{digest}" /2019/03/12/how-to-build-a-shed/', vocabulary) == []
    assert [s[2] for s in secret_scan.find_secrets(f"see {digest}", vocabulary)] == ["random"]
    hashes = " ".join("".join(draw.choice(list("0123456789abcdef"), 30)) for _ in range(20_000))
    assert len(secret_scan.find_secrets(hashes, vocabulary)) == 20_000


def test_dates_hours_and_offices_stay():
    plain = "On 2024-01-15 10:30, 15.01.2024 at 9:05 and 3/4/2021 12:00:59 Mr. President spoke; the President left 2024-01-16."
    assert surrogates.replace_values(plain, b"k") == (plain, 0)
    assert surrogates.replace_values("Card 2014-1234 5678 9012, born 2001-02-03 10:00, Dr. President and Dr. Okafor.", b"k")[1] == 2
