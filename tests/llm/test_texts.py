"""Corpus operators over small texts, against plain restatements of their results."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece

from themeweave.llm import decontamination, language_id, licence_scan, near_texts, personal_data, piece_codec, repeated_text, token_counts
from themeweave.llm.piece_model import CharacterMap, _fields, load_piece_model

COLUMNS = "doc_id bigint, text string, lang string, kind string"
WORDS = [w + x for w in "ba re ti lo mu".split() for x in "ne sa vi do pu".split()]


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


@pytest.fixture(scope="module")
def rows():
    """Prose made up for the test, with copies, near copies, and odd texts."""
    draw = random.Random(5)
    base = [" ".join(draw.choice(WORDS) for _ in range(draw.randint(30, 160))) for _ in range(12)]
    texts = [*base, *base[:4], base[0], base[1] + " more", "x" + base[2], base[3].replace(base[3].split()[9], "Zz", 1)]
    texts += [None, "", " ", "one", "Two words", "é😀 \n\t ß", "a" * 900, "MIT License. mit-license", "the GNU General Public License"]
    texts += [licence_scan.LICENCE_NOTICES["isc"], "ask me at jo@site.example or +49 (30) 1234567, card 4111 1111 1111 1111, 10.0.0.256 10.0.0.1"]
    return [(i, t, ["en", "de", None][i % 3], "same") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_pieces_match_the_library_and_spans_cover_the_source(documents, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_codec.MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    digests, counts = by_id(piece_codec.piece_digests(documents)), by_id(token_counts.document_token_counts(documents))
    encoded = by_id(piece_codec.encode_documents(documents))
    for i, text, *_ in rows:
        ids = library.encode(text or "")
        source, pieces = (text or "").encode(), encoded[i]["pieces"]
        assert pieces["ids"] == ids and counts[i]["n_tokens"] == len(ids)
        assert b"".join(source[a:b] for a, b in zip(pieces["starts"], pieces["ends"])) == source
        assert digests[i]["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_tokens_are_counted_right_across_chunks():
    model = load_piece_model(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL))
    counter, draw = token_counts.TokenCounter(model, chunk=7), random.Random(2)
    parts = ["a", "th", "ing", " ", "  ", "\n", "▁", "é", "😀", "<s>", "0", "return"]
    for _ in range(3000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 30)))
        assert counter.count(text) == len(model.library.encode(text)), repr(text)


def test_character_map_finds_the_longest_rule():
    normaliser = sentencepiece.SentencePieceNormalizer(rule_name="nfkc")
    compiled = dict(_fields(dict(_fields(normaliser.serialized_model_proto()))[3]))[2]
    rules = CharacterMap(compiled)
    assert rules.longest("ﬁx".encode(), 0) == (3, b"fi")
    assert rules.longest("é".encode(), 0) == (3, "é".encode())


def test_licences(documents, rows):
    found = by_id(licence_scan.scan_licences(documents))
    for i, text, *_ in rows:
        words, places = plain_words(text), []
        for name, label in licence_scan.LICENCE_NAMES.items():
            size = len(name.split())
            places += [(k, label) for k in range(len(words)) if " ".join(words[k : k + size]) == name]
        assert (found[i]["n_words"], found[i]["n_base"]) == (len(words), len(places))
        assert found[i]["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert (found[i]["first_word"], found[i]["last_word"]) == ((min(places)[0], max(places)[0]) if places else (None, None))
    assert found[len(rows) - 2]["labels"] == "isc"


def test_benchmark_passages(spark, documents, rows):
    long, short = plain_words(rows[5][1]), plain_words(rows[6][1])
    items = [(1, " ".join(long[3:20])), (2, " ".join(short[2:6])), (3, None), (4, "Two"), (4, "Two"), (None, "one"), (6, "not in any of them")]
    found = by_id(decontamination.find_benchmark_passages(documents, spark.createDataFrame(items, "item_id bigint, text string")))
    for i, text, *_ in rows:
        words, hit, ids = plain_words(text), set(), set()
        for item, passage in items:
            wanted = plain_words(passage)
            for at in range(max(1, len(wanted) - 9) if wanted else 0):
                window = wanted[at : at + 10]
                for k in range(len(words) - len(window) + 1):
                    if words[k : k + len(window)] == window:
                        hit |= set(range(k, k + len(window)))
                        ids.add(item)
        assert (found[i]["n_words"], found[i]["n_hit"], found[i]["n_items"]) == (len(words), len(hit), len(ids)), i


@pytest.mark.parametrize("words, similarity", [(3, 85), (5, 80)])
def test_near_texts(documents, rows, words, similarity):
    found, sets = by_id(near_texts.group_near_texts(documents, words, similarity)), {}
    for i, text, *_ in rows:
        own = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        sets[i] = {tuple(own[k : k + words]) for k in range(max(1, len(own) - words + 1))} if own else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in sets
    }


def test_personal_data(documents, rows):
    found = by_id(personal_data.personal_data_report(documents))
    last = found[len(rows) - 1]
    assert [last[f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [1, 1, 1, 1]
    assert sum(r["spans"] != "" for r in found.values()) == 1
    masked = by_id(personal_data.mask_personal_data(documents))
    assert masked[len(rows) - 1]["text"] == "ask me at [EMAIL] or [PHONE], card [CARD], 10.0.0.256 [IP]"
    assert all(masked[i]["text"] == t and masked[i]["kind"] == k for i, t, _, k in rows[:-1])


def test_identifiers_are_learned_from_their_contexts(spark):
    # Phone numbers and case numbers made up for the test.
    texts = [(i, f"please call me +49 30 12345{i:02} today") for i in range(30)] + [(99, "please call me 555-010-7788 today")]
    found = by_id(personal_data.personal_data_report(spark.createDataFrame(texts, "doc_id bigint, text string")))
    assert found[99]["spans"] == "identifier:15:27"


def test_contexts_are_whole_words_however_long(spark):
    # Phone and case numbers made up for the test.
    texts, starts = [], {}
    for k, before in enumerate(["see " + "long" * 9 + " " + "word" * 9 + " ", "and customer" + " " * 60 + "number" + " " * 70]):
        texts += [(100 * k + i, f"{before}+49 30 12345{i:02} today") for i in range(30)] + [(100 * k + 99, before + "555-010-778" + str(k) + " today")]
        starts[100 * k + 99] = len(before)
    found = by_id(personal_data.personal_data_report(spark.createDataFrame(texts, "doc_id bigint, text string")))
    assert {i: found[i]["spans"] for i in starts} == {i: f"identifier:{at}:{at + 12}" for i, at in starts.items()}


def test_digits_are_found_however_they_are_grouped(spark):
    # Card, phone and case numbers made up for the test.
    texts = [(i, f"please call me +49 30 12345{i:02} today") for i in range(30)]
    texts += [(90, "call 411 111 111 111 111 1"), (91, "4-1-1-1-1-1-1-1-1-1-1-1-1-1-1-1"), (99, "please call me a1b2c3d4e5f6 today")]
    found = by_id(personal_data.personal_data_report(spark.createDataFrame(texts, "doc_id bigint, text string")))
    assert [(found[i]["n_card"], found[i]["spans"]) for i in (90, 91)] == [(1, "card:5:26"), (1, "card:0:31")]
    assert found[99]["spans"] == "identifier:15:27"


def test_repeated_text(documents, rows):
    found = by_id(repeated_text.repeated_text_report(documents))
    plain = {i: (t or "").encode() for i, t, *_ in rows}
    seen = Counter(b[k : k + 400] for b in plain.values() for k in range(len(b) - 399))
    for i, text in plain.items():
        gone = {p for k in range(len(text) - 399) if seen[text[k : k + 400]] > 1 for p in range(k, k + 400)}
        kept = bytes(b for p, b in enumerate(text) if p not in gone)
        assert found[i]["n_removed"] == len(gone) and found[i]["n_spans"] == sum(p - 1 not in gone for p in gone)
        assert found[i]["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_language_of_held_out_texts(spark):
    draw = random.Random(1)
    ends = {"en": ["ing", "ed", "the"], "de": ["ung", "sch", "ein"]}
    rows = [(i, " ".join(draw.choice("bdfgk") + draw.choice(ends[x]) for _ in range(40)), x) for i in range(300) for x in [["en", "de"][i % 2]]]
    rows += [(900, None, "en"), (901, "12 !", "de"), (902, "bing ding the", None)]
    named = by_id(language_id.identify_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")))
    assert all(named[i]["lang_pred"] == x for i, _, x in rows[:300] if named[i]["held_out"])
    assert (named[900]["lang_pred"], named[901]["lang_pred"], named[902]["lang_pred"]) == ("und", "und", "en")


def test_rare_ones_of_a_hundred_languages_are_learned(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SAMPLE_BYTES", 30 << 20)
    draw = random.Random(2)
    syllables = [a + b for a in "bdfgklmnprstvwz" for b in "aeiou"]
    own = [draw.sample(syllables, 6) for _ in range(100)]
    rows = []
    for language in range(100):
        for _ in range(240 if language < 5 else 30):
            text = " ".join("".join(draw.choices(own[language], k=3)) for _ in range(80))
            rows.append((len(rows), text, f"x{language:02}"))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    sample = language_id.labelled_sample(table).selectExpr("count(distinct lang)", "sum(octet_length(buckets) + octet_length(shares))").first()
    assert sample[0] == 100 and sample[1] < 30 << 20
    named = by_id(language_id.identify_languages(table))
    rare = [named[i]["lang_pred"] == lang for i, _, lang in rows if named[i]["held_out"] and lang > "x04"]
    assert sum(rare) > 0.95 * len(rare)


def test_columns_of_any_name_are_kept(spark):
    rows = [(1, "mail a@b.example", "m", 5, "b", "p"), (2, None, None, None, None, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, more string, _id int, _base string, `odd.name` string")
    masked = by_id(personal_data.mask_personal_data(table))
    assert tuple(masked[1]) == (1, "mail [EMAIL]", "m", 5, "b", "p") and tuple(masked[2]) == rows[1]
    encoded = piece_codec.encode_documents(table.withColumnRenamed("more", "pieces"))
    assert encoded.columns == ["doc_id", "text", "_id", "_base", "odd.name", "pieces"]
    assert by_id(encoded)[2]["pieces"] == ([], [], [])


def test_a_licence_is_named_only_by_all_its_words():
    automaton = licence_scan.LicenceAutomaton({"isc": licence_scan.LICENCE_NOTICES["isc"]}, {"general public license": "gpl"})
    assert automaton.scan(b"under the public license of")[1] == []
    assert automaton.scan(b"under the general public license of")[1] == [("gpl", 2, 4)]


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    items = spark.createDataFrame([], "item_id bigint, text string")
    for result in (
        language_id.identify_languages(none), licence_scan.scan_licences(none), near_texts.group_near_texts(none),
        decontamination.contamination_report(none, items), personal_data.personal_data_report(none),
        repeated_text.repeated_text_report(none), piece_codec.piece_digests(none), token_counts.document_token_counts(none),
    ):
        assert result.count() == 0
    assert not any(r["contaminated"] for r in decontamination.contamination_report(documents, items).collect())
