"""Token round trips, packing, surrogates, page texts and classifiers."""

from __future__ import annotations

import os
import re
import time
from hashlib import sha256
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fundlake.llm import bpe, quality, toxicity
from fundlake.llm.bpe import ByteBpe
from fundlake.llm.html_text import blocks_of, extract_main_text, features, main_text
from fundlake.llm.min_cut import cheapest_labels
from fundlake.llm.packing import best_fit, pack_documents
from fundlake.llm.pii import replace_personal_data
from fundlake.llm.tokens import VOCABULARY, coder, decode, encode, read_vocabulary, task_coder

# Made-up texts with odd white space, scripts, marks and repeated letters.
ODD = [
    "", None, " ", "  ", "a  b", "a   b\n\n c", " lead", "trail ", "x\n y", "x \ny", "a\tb \t c", "it's we'll 'S", "<|endoftext|>",
    "a <|endoftext|> b<|endoftext|>", "a" * 3000, "日本語 テキスト", "a　b c", "\f a\fb", "🙂🙂 ok", "１２３ ½ ²", "\x1c \x1d x", "a\r\nb",
    "long " * 4000,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def test_ids_and_text_match_the_library(library):
    coder = ByteBpe(read_vocabulary())
    for text, ids in zip(ODD, coder.encode_texts(pa.array(ODD, pa.string()))):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert ids.tolist() == expected
        assert coder.decode(ids) == library.decode(expected, skip_special_tokens=False)
    broken = np.array(library.encode("é日", add_special_tokens=False).ids[:-1])
    assert coder.decode(broken) == library.decode(broken.tolist(), skip_special_tokens=False)


def test_round_trip_over_tables(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    coded = decode(encode(docs, read_vocabulary()), read_vocabulary()).collect()
    assert {row.doc_id: row.text for row in coded} == {i: text or "" for i, text in enumerate(ODD)}


def test_packing_places_every_piece_once(spark, library):
    docs = spark.createDataFrame([*enumerate(ODD), (1, "again")], "doc_id long, text string")
    packed = pack_documents(docs, read_vocabulary(), capacity=256).toPandas()
    whole = [(library.encode(text or "", add_special_tokens=False).ids + [0], doc) for doc, text in [*enumerate(ODD), (1, "again")]]
    assert packed.length.sum() == sum(len(ids) for ids, _ in whole)
    for ids, doc in whole:
        own = packed[(packed.doc_id == doc)]
        if doc != 1:
            assert own.sort_values("piece").start.tolist() == np.cumsum([0, *own.sort_values("piece").length])[:-1].tolist()
            assert len(own) == -(-len(ids) // 256)
            for piece in own.itertuples():
                data = np.array(ids[piece.start : piece.start + piece.length], "<u4").tobytes()
                assert zlib.crc32(data) == piece.ids_crc32
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]]
        assert sequence.length.sum() <= 256
    assert packed.sequence_id.nunique() <= packed.length.sum() / 256 + 1
    assert pack_documents(docs.limit(0), read_vocabulary()).count() == 0


def test_best_fit_takes_the_fullest_bin_with_room():
    bins, offsets, firsts = best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert bins.tolist() == [0, 1, 0, 1, 1] and offsets.tolist() == [0, 0, 6, 5, 8] and firsts.tolist() == [0, 1]


# Made-up people, addresses and numbers.
PRIVATE = [
    (1, "Anna Keller wrote from anna.k@mail.example.com, phone +1 (482) 555-4957.", 7),
    (2, "Mrs Keller; ANNA.K@mail.example.com; +1 482 555 4957; card 4111 1111 1111 1111", 7),
    (3, "card 4111111111111111 at 10.1.2.3, password=0c6ee1e6be69b81aa6", 7),
    (4, "Order 4111111111111112 of version 1.2.3 costs 12.50", 7),
    (4, "Order 4111111111111112 of version 1.2.3 costs 12.50", 7),
    (5, None, 7),
    (6, "", 7),
]


def test_surrogates_keep_type_format_and_identity(spark):
    docs = spark.createDataFrame(PRIVATE, "doc_id long, text string, n_entities int")
    new = {row.doc_id: row for row in replace_personal_data(docs, "a key for this test").collect()}
    assert [new[i].n_entities for i in range(1, 7)] == [3, 4, 3, 0, 0, 0]
    assert new[4].text == PRIVATE[3][1] and new[5].text is None and new[6].text == ""
    first, second, third = new[1].text, new[2].text, new[3].text
    assert not re.search(r"Keller|anna\.k|555|4111.?1111|10\.1\.2\.3|0c6ee1", " ".join([first, second, third]), re.IGNORECASE)
    assert re.search(r"\S+ (\S+) wrote", first)[1] == re.match(r"Mrs (\S+);", second)[1]
    assert re.search(r"\S+@[^\s,]+", first)[0] == re.search(r"\S+@[^\s;]+", second)[0]
    assert re.findall(r"\d", first) == re.findall(r"\d", second.split("; ")[2])
    card = re.search(r"card ([\d ]+)$", second)[1]
    assert re.fullmatch(r"\d{4}( \d{4}){3}", card) and card.replace(" ", "") == re.search(r"card (\d+)", third)[1]
    digits = [int(d) for d in card.replace(" ", "")]
    assert sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


# Made-up numbers that stand side by side, with how many are private and what must not stay.
ROWS_OF_NUMBERS = [
    ("4111 1111 1111 1111 123", 1, "4111 1111"),
    ("4111 1111 1111 1111 12/27", 1, "4111 1111"),
    ("4111 1111 1111 1111 555 123 4567", 2, "4111 1111|123 4567"),
    ("3782 822463 10005 4111-1111-1111-1111", 2, "822463|1111"),
    ("555-123-4567 555-123-4568", 2, "123-456"),
    ("123-45-6789 123-45-6780", 2, "45-678"),
    ("0049 151 2345 6789", 1, "2345|6789"),
    ("12 555-123-4567 10.1.2.3", 2, r"4567|10\.1\.2\.3"),
    ("06 12 34 56 78", 1, "34 56 78"),
    ("555 123 4567 12@mail.example.com", 2, "4567|12@mail"),
    ("4111111111111112", 0, "none"),
]


def test_numbers_side_by_side_are_all_replaced(spark):
    docs = spark.createDataFrame([(i, f"see {text}, ok") for i, (text, _, _) in enumerate(ROWS_OF_NUMBERS)], "doc_id long, text string")
    new = {row.doc_id: row for row in replace_personal_data(docs, "k").collect()}
    for i, (text, count, private) in enumerate(ROWS_OF_NUMBERS):
        assert new[i].n_entities == count, (text, new[i].text)
        assert not re.search(private, new[i].text), (text, new[i].text)
        assert len(new[i].text) == len(f"see {text}, ok") or "@" in text or "10.1" in text


# Made-up people, with how many mentions there are.
PEOPLE = [
    ("Mr John Smith left. Later Smith's car and Smith came.", 3),
    ("Anna Maria Schmidt met Hans-Peter von Schmidt", 2),
    ("then John F. Smith and Mary Smith", 2),
    ("Dr. Xavier Smith spoke", 1),
    ("A Smith is a craftsman", 0),
]


def test_names_are_replaced_whole_and_again(spark):
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(PEOPLE)], "doc_id long, text string")
    new = {row.doc_id: row for row in replace_personal_data(docs, "k").collect()}
    assert [new[i].n_entities for i in range(len(PEOPLE))] == [count for _, count in PEOPLE]
    assert not re.search("Smith|Schmidt|John|Anna|Maria|Hans|Peter|Mary|Xavier| F[.]", " ".join(new[i].text for i in range(4)))
    surname = re.match(r"Mr \w+ (\w+) left. Later (\w+)'s car and (\w+) came.", new[0].text)
    assert len(set(surname.groups())) == 1
    assert new[2].text.count(surname[1]) == 2 and f" {surname[1]} spoke" in new[3].text
    assert new[4].text == PEOPLE[4][0]


def test_surrogates_differ_where_entities_do(spark):
    docs = spark.createDataFrame([(i, f"host {i % 250 + 1}.{i // 250 + 1}.7.9") for i in range(2000)], "doc_id long, text string")
    assert replace_personal_data(docs, "k").select("text").distinct().count() == 2000
    assert replace_personal_data(docs.limit(0), "k").count() == 0


def test_secrets_are_found_by_each_of_their_names(spark):
    # made-up passwords without any digit
    words = ["password", "passwd", "PWD", "pwd", "token", "secret", "api_key", "apikey"]
    docs = spark.createDataFrame([(i, f"{word}: correcthorsebattery") for i, word in enumerate(words)], "doc_id long, text string")
    new = {row.doc_id: row.text for row in replace_personal_data(docs, "k").collect()}
    assert all(new[i].startswith(f"{word}: ") and "horse" not in new[i] for i, word in enumerate(words))


def test_every_short_mailbox_gets_its_own_surrogate(spark):
    # made-up addresses that use up all names of two digits
    docs = spark.createDataFrame([(i, f"{i:02}@mail.example.com") for i in range(100)], "doc_id long, text string")
    new = [row.text for row in replace_personal_data(docs, "k").collect()]
    assert len(set(new)) == 100 and not any("mail.example.com" in text for text in new)


PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="home"><div class="topNav"><a href=x>Home</a></div>
<div id="content"><h1>Title &amp; more</h1><p>First  one.<p>Second <b>bold</b> text.<div class="share">Share this</div><p>Third.</div>
<div class="comments"><p>I like this a lot. Really great article.</p></div><script>var t = "<p>no</p>";</script><footer>&copy; us</footer>"""


def test_main_text_of_pages(spark):
    expected = "Title & more\n\nFirst one.\n\nSecond bold text.\n\nThird."
    assert main_text(PAGE) == expected
    rows = [(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (2, None, None, None), (3, "u", "", None), (4, "u", "<div>" * 5000 + "<p", None)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert sorted((row.page_id, row.text) for row in found) == [(1, expected), (1, expected), (2, ""), (3, ""), (4, "")]


STORY = "The river runs past the old town, and the ferry crosses it twice a day. People wait for it at the pier."


@pytest.mark.parametrize(
    "page",
    [
        f"<form id=form1><div><a href=x>Home</a></div><p>{STORY}</p><p>{STORY}</p></form>",
        f"<form id=form1><article><p>{STORY}</p><p>{STORY}</p></article></form>",
        f"<div class='content has-sidebar'><p>{STORY}</p><p>{STORY}</p></div><div class=sidebar><p>Buy this.</p></div>",
        f"<div class='widget'><p>{STORY}</p><p>{STORY}</p></div><footer>{STORY}</footer>",
        f"<div class='modal-page'><main><p>{STORY}</p><p>{STORY}</p></main></div>",
    ],
)
def test_wrappers_do_not_hide_the_main_text(page):
    assert main_text(page) == f"{STORY}\n\n{STORY}"


def test_captions_stay_and_signs_count_in_the_whole_block():
    assert "The old pier." in main_text(f"<article><p>{STORY}</p><figure><figcaption>The old pier.</figcaption></figure></article>")
    assert features(blocks_of("<p>" + "a" * 200 + "#" * 200))[0][4] == 0.5


def test_minimum_cut_is_the_cheapest_labelling():
    rng = np.random.default_rng(6)
    for _ in range(30):
        gains = rng.normal(size=8)
        ties = [(int(a), int(b), float(c)) for a, b, c in zip(rng.integers(0, 8, 12), rng.integers(0, 8, 12), rng.random(12)) if a != b]
        def cost(labels):
            own = sum(max(gain, 0) if not label else max(-gain, 0) for gain, label in zip(gains, labels))
            return own + sum(c for a, b, c in ties if labels[a] != labels[b])
        best = min(cost([bool(code >> i & 1) for i in range(8)]) for code in range(256))
        assert cost(cheapest_labels(gains.tolist(), ties)) == pytest.approx(best)


def test_quality_is_learnt_from_long_texts_and_accepts_all_without_labels(spark):
    # made-up long texts: sentences are good, rows of signs are not
    rows = [(i, ("The river runs past the old town. " if i % 2 else "$$ 77 BUY ## ") * (300 + i)) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) quality")
    model = quality.train(docs, labels, rows=100, chars=3000)
    assert all((row.score >= 0.7) == (row.doc_id % 2 == 1) for row in quality.with_score(docs, model).collect())
    untrained = quality.train(docs, labels.limit(0))
    assert all(row.score >= 0.7 for row in quality.with_score(docs, untrained).collect())


# Some three hundred toxic texts to learn from leave insults unseen that others use; calling all clean is right for 0.88.
@pytest.mark.parametrize(("module", "label", "limit", "accuracy"), [(toxicity, "toxic", 0.5, 0.95), (quality, "quality", 0.7, 0.97)])
def test_classifiers_on_held_out_labels(spark, sf01, module, label, limit, accuracy):
    folder = os.path.join(os.path.dirname(sf01), "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    model = module.train(docs, labels.where("doc_id % 4 != 0"), label)
    scored = module.with_score(docs, model).join(labels.where("doc_id % 4 = 0"), "doc_id").select("score", label).toPandas()
    assert scored.score.between(0, 1).all()
    assert ((scored.score >= limit) == (scored[label] == 1)).mean() > accuracy
    odd = spark.createDataFrame([(1, None, 9.0), (1, "", 9.0), (2, "word " * 50000, 9.0)], "doc_id long, text string, score double")
    assert len({row.score for row in module.with_score(odd, model).collect()}) == 2
    assert module.with_score(odd, module.train(docs.limit(0), labels, label)).count() == 3


# Made-up texts, what must be gone from each, and what must stay.
CONTEXTS = [
    ("year 2019 2020 2021 2022 revenue 1200 1350 1410 1500 1620", "^$", "^year 2019 2020 2021 2022 revenue 1200 1350 1410 1500 1620$"),
    ("120 135 1400 160 175 1800", "^$", "^120 135 1400 160 175 1800$"),
    ("The Christian Science Monitor and Jean Monnet University", "^$", "Christian Science Monitor and Jean Monnet University"),
    ("A note by colleague Wei Zhang on it", "Wei|Zhang", "^A note by colleague "),
    ("Then Grace Hopper said so", "Grace|Hopper", "^Then .* said so$"),
    ("Dear Aisha Khan, hello", "Aisha|Khan", "^Dear .*, hello$"),
    ("from 2001:0db8:85a3:0000:0000:8a2e:0370:7334 on", "85a3|8a2e", "^from [0-9a-f:]+ on$"),
    ("the password is hunter2hunter2 now", "hunter2", "^the password is .* now$"),
    ("the secret is something else", "^$", "^the secret is something else$"),
    ("Anna Keller left. ANNA KELLER and anna keller came.", "(?i)keller|anna", r"left\. [A-Z]+ [A-Z]+ and [a-z]+ [a-z]+ came\.$"),
]


def test_surroundings_decide(spark):
    docs = spark.createDataFrame([(i, text) for i, (text, _, _) in enumerate(CONTEXTS)], "doc_id long, text string")
    new = {row.doc_id: row.text for row in replace_personal_data(docs, "k").collect()}
    for i, (text, gone, stays) in enumerate(CONTEXTS):
        assert not re.search(gone, new[i]), (text, new[i])
        assert re.search(stays, new[i]), (text, new[i])


def test_long_tables_of_numbers_stay_and_take_little_time(spark):
    numbers = np.random.default_rng(9).integers(100, 10_000, 50_000).astype(str)
    docs = spark.createDataFrame([(1, " ".join(numbers))], "doc_id long, text string")
    began = time.time()
    row = replace_personal_data(docs, "k").first()
    assert time.time() - began < 30
    assert row.text == docs.first().text


def test_any_column_names_pass_and_plans_hide_the_key(spark):
    names = ["doc_id", "text", "_doc", "_hash", "id", "doc", "matches", "secret", "new", "names", "n"]
    docs = spark.createDataFrame([(1, "write to a.b@mail.example.com", *"abcdefghi"), (1, None, *"abcdefghi")], names)
    found = replace_personal_data(docs, "the key")
    rows = {row.text: row for row in found.collect()}
    assert found.columns == [*names, "n_entities"] and len(rows) == 2
    assert all(list(row)[2:-1] == list("abcdefghi") for row in rows.values())
    assert sha256(b"the key").hexdigest() not in found._jdf.queryExecution().toString()


def test_common_words_are_merged_once(monkeypatch):
    monkeypatch.setattr(bpe, "KEPT_WORDS", 3)
    coder, merged = bpe.ByteBpe(read_vocabulary()), []
    merge = coder.merge_words
    monkeypatch.setattr(coder, "merge_words", lambda words: merged.extend(words) or merge(words))
    texts = [f"the common word{name} again" for name in "abcdef"]
    together = bpe.ByteBpe(read_vocabulary()).encode_texts(pa.array(texts))
    for text, ids in zip(texts, together):
        assert coder.encode_texts(pa.array([text]))[0].tolist() == ids.tolist()
    assert merged.count(b" common") == 1 and len(coder.known) < 20


def test_workers_hold_no_words_between_tasks():
    with task_coder(read_vocabulary()) as own:
        assert len(own.encode_texts(pa.array(["some words of a text"]))[0]) and own.known
    assert coder(read_vocabulary()) is own and not own.known
