"""The operators against brute-force statements, over small rows made up for these tests."""

import collections
import gzip
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderlake.llm import simhash, toxicity
from orderlake.llm.decontaminate import _window_prefixes, drop_contaminated, find_contamination
from orderlake.llm.main_text import extract_main_text, main_text
from orderlake.llm.pieces import decode_pieces, encode_pieces
from orderlake.llm.quality import clean_documents, judge_documents
from orderlake.llm.secrets import KINDS, find_spans, mask_secrets, mask_spans
from orderlake.llm.token_files import TokenFileReader, open_store, read_token_files, write_token_files
from orderlake.llm.tokens import TextEncoder, count_tokens, read_vocabulary
from orderlake.llm.toxicity import fit, score_toxicity
from orderlake.llm.warc import read_archives, write_archives

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id bigint, text string, word string, count int, quality int"


def _texts() -> list[tuple[int, str | None]]:
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("ba", "Lo", "mé", "ßi", "3") for b in ("ra", "ti", "no.", "su", "")]
    rows = [(k, " ".join(rng.choices(words, k=rng.choice([3, 60, 90, 200])))) for k in range(40)]
    passage = " ".join(f"item{k}" for k in range(30))
    rows += [(40, rows[1][1] + " " + passage), (41, f"{passage[:70]}\n{rows[2][1]}"), (42, rows[2][1] + " end"),
             (43, None), (44, ""), (45, " \n\t "), (46, "same line here\n" * 40), (47, rows[3][1]), (47, rows[3][1]),
             (48, "one two"), (49, "x" * 5000 + " <|endoftext|>  y ▁ z ")]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with odd rows and columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "w", 1, 2) for i, t in _texts()], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_quality_measures(docs, no_docs):
    expected = []
    for doc_id, text in _texts():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        threes = list(zip(words, words[1:], words[2:]))
        often = collections.Counter(threes)
        repeated = {k + j for k, t in enumerate(threes) if often[t] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\r\x0b\x0c")]
        expected.append((doc_id, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
                         len(lines) - len(set(lines)), len(repeated),
                         len(words) < 50 or 100 * len(repeated) > 50 * len(words)))
    judged = judge_documents(docs, into="q")
    got = judged.select("doc_id", "q.n_words", "q.word_chars", "q.n_symbols", "q.n_dup_lines", "q.n_repeat_words", "q.base_failed")
    assert rows_of(got) == sorted(expected, key=str)
    assert judged.where("q.kept and q.base_failed").isEmpty()
    assert clean_documents(docs).columns == docs.columns
    assert clean_documents(no_docs).isEmpty()


def test_failing_lines_are_removed_and_thin_documents_rejected(spark):
    sentences = [f"Sentence{k} has word{k}, and an end{k}." for k in range(24)]
    prose, more = " ".join(sentences[:12]), " ".join(sentences[12:])
    bar = "Home | News | Sport | Weather | More"
    rows = [(1, f"{bar}\n{prose}\n{more}\nAll rights reserved."), (2, f"{prose}\n" + f"{bar} | Again\n" * 60)]
    kept = clean_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert [(r.doc_id, r.text) for r in kept] == [(1, f"{prose}\n{more}")]


def test_sound_lines_stay_as_they_are(spark):
    prose = " ".join(f"Sentence{k} has word{k}, and an end{k}." for k in range(20))
    good = "\n".join(["# Usage", "", prose, "  ", "* milk", "* 3 eggs", "", "It costs $5.", "Wow!! Great.", "**Note:** R & D got 5% of $3, #2 got 4 %.",
                      "> quoted", "", prose.upper()])
    poor = ["Of&&& the*** last### one$$$", "BUY!! NOW!! OR!! NEVER!!", "Home | News | Sport | More"]
    rows = [(1, good), (2, "\n".join([poor[0], good, *poor[1:]])), (3, good + "\n" * 5000)]
    kept = clean_documents(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert rows_of(kept) == [(1, good), (2, good), (3, good + "\n" * 5000)]


def test_long_items_give_narrow_rows(spark):
    rng = random.Random(8)
    words = [f"w{int(rng.paretovariate(0.6)) % 4000}" for _ in range(20_000)]
    other = [f"w{rng.randrange(50)}" for _ in range(300)]
    texts = [(1, " ".join(words[500:900])), (2, " ".join(other)), (3, " ".join(words[7:16])), (4, " ".join(words[-10:] + other + words[:10]))]
    items = [(1, " ".join(words)), (1, " ".join(words[:4000])), (2, " ".join(other[:5]))]
    docs, table = spark.createDataFrame(texts, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")
    prefixes = _window_prefixes(docs, table, 10)
    assert prefixes.agg({"length": "max"}).first()[0] == 10 and prefixes.where("size(around) > 19").isEmpty()
    windows = {tuple(w[s:s + n]) for _, t in items for w in [t.split()] for n in [min(10, len(w))] for s in range(len(w) - n + 1)}
    for row in find_contamination(docs, table).collect():
        text = dict(texts)[row.doc_id].split()
        hit = {at + k for at in range(len(text)) for n in (5, 10) if tuple(text[at:at + n]) in windows and at + n <= len(text) for k in range(n)}
        assert (row.n_words, row.n_hit) == (len(text), len(hit))


def test_contamination_equals_brute_force(spark, docs, no_docs):
    items = [(7, " ".join(f"ITEM{k}" for k in range(30))), (7, None), (8, "one two"), (9, "..."), (10, "absent words here")]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    expected = []
    for doc_id, text in _texts():
        words, hit, ids = split(text), set(), set()
        for item_id, item in items:
            item = split(item)
            size = min(10, len(item))
            for s in range(len(item) - size + 1 if item else 0):
                for at in range(len(words) - size + 1):
                    if words[at:at + size] == item[s:s + size]:
                        hit.update(range(at, at + size))
                        ids.add(item_id)
        expected.append((doc_id, len(words), len(hit), sorted(ids)))
    got = [(r.doc_id, r.n_words, r.n_hit, sorted(r.item_ids)) for r in find_contamination(docs, table).collect()]
    assert sorted(got) == sorted(expected)
    clean = {r.doc_id for r in drop_contaminated(docs, table).collect()}
    assert clean == {e[0] for e in expected if not e[2]}
    assert find_contamination(no_docs, table).isEmpty()
    assert find_contamination(docs, table.limit(0)).where("n_hit > 0").isEmpty()


@pytest.mark.parametrize("block, pairwise", [(8192, 16), (3, 2)])
def test_near_duplicates_equal_brute_force(docs, no_docs, monkeypatch, block, pairwise):
    monkeypatch.setattr(simhash, "BLOCK_ENTRIES", block)
    monkeypatch.setattr(simhash, "PAIRWISE_ENTRIES", pairwise)
    prints = []
    for doc_id, text in _texts():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        size = min(4, len(words))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + size]), 42) for k in range(len(words) - size + 1)] if words else []
        prints.append((doc_id, sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))))
    least = {f: min(i for i, g in prints if g == f) for _, f in prints}
    for _ in least:
        least = {f: min(least[g] for g in least if (f ^ g).bit_count() <= 4) for f in least}
    got = simhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got) == sorted((i, f, least[f]) for i, f in prints)
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(docs).collect()) == sorted(set(least.values()))
    assert simhash.near_duplicates(no_docs).isEmpty()


def test_different_texts_under_one_id_both_stay(spark):
    one, two, three = (" ".join(f"{w}{k}" for k in range(60)) for w in ("red", "blue", "green"))
    rows = [(1, one), (2, one), (2, two), (2, two), (2, three), (3, three)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert rows_of(kept) == sorted([(1, one), (2, two), (2, three)], key=str)


def test_token_counts_and_files(docs, no_docs):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in _texts()}
    counts = count_tokens(docs, path).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in counts) == sorted((i, len((t or "").encode()), len(ids[i])) for i, t in _texts())
    expected, start = [], 0
    for doc_id, _ in sorted(_texts(), key=lambda r: r[0]):
        ended = np.array([*ids[doc_id], 2], "<u4").tobytes()
        expected.append((doc_id, start, len(ended) // 4, zlib.crc32(ended)))
        start += len(ended) // 4
    folder, manifest = write_token_files(docs, path, end_id=2)
    assert rows_of(read_token_files(folder, manifest)) == sorted(expected, key=str)
    # A single document is read without its neighbours.
    store, root = open_store(folder)
    with store.open_input_file(f"{root}/files/{manifest.first().file}") as source:
        reader = TokenFileReader(source)
        last = len(reader.doc_ids) - 1
        assert b"".join(reader.blocks(last)) == np.array([*ids[reader.doc_ids[last]], 2], "<u4").tobytes()
    assert read_token_files(*write_token_files(no_docs, path, end_id=2)).isEmpty()


def test_spliced_chunks_equal_whole_encoding():
    definition = read_vocabulary(vocabulary("byte_bpe_50k.json"))
    library, rng = Tokenizer.from_str(definition), random.Random(2)
    parts = ["a", "b", "'s", "'re", " ", "  ", "\n", "1", "²", "!", "é", "日本", "<|endoftext|>", "'", " the", "x" * 40, " " * 30]
    for chunk, overlap in ((20, 17), (33, 20), (50, 30)):
        encoder = TextEncoder(definition, chunk, overlap)
        for _ in range(100):
            text = "".join(rng.choices(parts, k=rng.randint(0, 120)))
            whole = np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            assert b"".join(encoder.encode_long(text)) == whole
            assert b"".join(encoder.blocks(text)) == whole


def test_whole_texts_equal_the_library():
    definition = read_vocabulary(vocabulary("byte_bpe_50k.json"))
    library, encoder = Tokenizer.from_str(definition), TextEncoder(definition)
    texts = [f"a{chr(k)}b 1{chr(k)}2 {chr(k)}.  {chr(k)}{chr(k)}" for k in range(1, 0x30000, 7) if not 0xD800 <= k < 0xE000]
    for text in [*texts, "x" * 60_000, " " * 60_000 + "x", "<|endoftext|> <|endoftext|>a", ""]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert b"".join(encoder.blocks(text)) == np.array(ids, "<u4").tobytes()


def test_pieces_equal_the_library(docs, no_docs):
    path = vocabulary("piece_bpe_32k.model")
    library, texts = SentencePieceProcessor(model_file=path), dict(_texts())
    encoded = encode_pieces(docs, path)
    for row in encoded.collect():
        assert row.piece_ids == library.encode(texts[row.doc_id] or "")
        assert row.restored == ("▁" not in (texts[row.doc_id] or ""))
    assert all(r.text == (texts[r.doc_id] or "").replace("▁", " ") for r in decode_pieces(encoded, path).collect())
    assert encode_pieces(no_docs, path).isEmpty()


def test_secret_spans(docs):
    # Credentials in this test are made up.
    key, value = "AKIA" + "Z9" * 9, "aB3" * 12
    text = f"id {key} then {value}; password = 'hunter22' and token: abc. {'0f' * 12}"
    found = [(KINDS[s.kind], text[s.start:s.end]) for s in find_spans(text)]
    assert found == [("access", key), ("secret", value), ("assign", "password = 'hunter22"), ("hex", "0f" * 12)]
    assert find_spans(f"{value} alone, and https://example.org/ alone") != []
    assert find_spans(f"{value} alone") == []
    assert find_spans("see https://example.org/ alone") == []
    assert "hunter22" not in mask_spans(text, find_spans(text))
    assert rows_of(mask_secrets(docs)) == rows_of(docs)


def _named(text: str) -> list[tuple[str, str]]:
    return [(KINDS[s.kind], text[s.start:s.end]) for s in find_spans(text)]


def test_links_hold_no_secrets_of_their_own():
    # Links and credentials in this test are made up.
    value, link = "aB3" * 12, "https://docs.example.org/d/" + "xY7" * 12 + "/edit"
    for text in (f"see {link}", f"see {link} and {link.replace('docs', 'img')}.png", f"https://example.org/{'0f' * 16} and user: maria"):
        assert {kind for kind, _ in _named(text)} <= {"hex"}
    assert ("secret", value) in _named(f"{link} {value}")
    # The distance is that between the parts, however long they are.
    long = "https://example.org/" + "a/" * 400
    assert _named(f"{long} {value}") == [("endpoint", long), ("secret", value)]
    assert _named(f"{long}{' ' * 301}{value}") == []
    assert ("identifier", "user=maria") in _named(f"user=maria postgres://db/?password=hunter22")


def test_base_spans_equal_a_plain_scan():
    # Credentials in this test are made up.
    rng = random.Random(6)
    parts = ["password", "API_KEY", "apikey", "secret", "toKen", '"', "'", " ", "  ", ":", "=", "abc", "hunter22", "x/+.-_=", "AKIA", "Z9" * 8, "0f" * 6,
             "é", "\n", "ſecret", "passwd", "\t"]
    letters = lambda word: "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)
    names = "|".join([*map(letters, ("password", "passwd", "secret", "token")), letters("api") + "_?" + letters("key")])
    plain = [re.compile(rf"({names})[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"), re.compile("AKIA[A-Z0-9]+"), re.compile("[0-9a-f]+")]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        expected = [(m.start(), 0, m.end()) for m in plain[0].finditer(text) if len(m[2]) >= 6]
        expected += [(m.start(), k, m.end()) for k, least in ((1, 20), (2, 24)) for m in plain[k].finditer(text) if len(m[0]) >= least]
        assert [tuple(s) for s in find_spans(text) if s.kind < 3] == sorted(expected)


@pytest.mark.parametrize("sign", ["=", " = ", '="', "='", ": "])
def test_secrets_of_settings_files(sign):
    # Credentials in this test are made up.
    key, value, end = "AKIA" + "Z9" * 8, "aB3/" * 10, sign[-1].strip("=: ")
    for name, known in (("AWS_ACCESS_KEY_ID", key), ("DB_USER", "maria"), ("dbUser", "maria")):
        text = f"{name}{sign}{known}{end}\nAWS_SECRET_ACCESS_KEY{sign}{value}{end}\n"
        spans = find_spans(text)
        assert ("secret", value) in [(KINDS[s.kind], text[s.start:s.end]) for s in spans]
        assert known not in mask_spans(text, spans) and value not in mask_spans(text, spans)


def test_main_text(spark):
    page = """<html><head><title>T</title><script>var a = "<p>";</script></head><body><header><h1>Site</h1></header>
    <nav><a>Menu</a></nav><div id="cookie-notice">We use cookies, always. Accept, please.</div>
    <div class="sidebar"><p>Other, news. And more, here.</p></div>
    <div class="text"><h2>Big &amp; bold</h2><p>One  <a href=x>link</a>,\ntwo.<p>Last &lt;one&gt;&nbsp;here, long enough to count.</div>
    <div class="comments"><p>I, too, think so. Yes!</p></div><footer>c</footer></body></html>"""
    assert main_text(page) == "Big & bold\nOne link, two.\nLast <one> here, long enough to count."
    pages = spark.createDataFrame([(1, None, None), (2, "u", page)], "page_id bigint, url string, html string")
    assert [(r.page_id, r.n_chars) for r in extract_main_text(pages).orderBy("page_id").collect()] == [(1, 0), (2, len(main_text(page)))]


@pytest.mark.parametrize("wrapper", ['div class="site has-sidebar"', 'div id="page" class="no-sidebar"', 'form id="page"'])
@pytest.mark.parametrize("body", ["article", "main", "div"])
def test_named_wrappers_keep_their_article(wrapper, body):
    sentences = "\n".join(f"Sentence {k} is long enough, and it has an end." for k in range(5))
    text = "".join(f"<p>{s}</p>" for s in sentences.split("\n"))
    aside = '<div class="sidebar"><p>Other, news. And more, here.</p></div>'
    comments = '<div id="comments"><article class="comment"><p>I, too, think so. Yes!</p></article></div>'
    page = f"<body><{wrapper}>{aside}<{body}>{text}</{body}>{comments}</{wrapper.split()[0]}></body>"
    assert main_text(page) == sentences
    teaser = '<div class="related"><article><p>Read on</p></article></div>'
    assert main_text(f"<body><div>{text}</div>{teaser}</body>") == sentences


@pytest.mark.parametrize("outer", ["article", "main", 'div class="post"'])
@pytest.mark.parametrize("paragraphs", [1, 5, 300])
def test_short_parts_stay_beside_long_ones(outer, paragraphs):
    body = [f"Paragraph {k} goes on for a while, as they do, and then it comes to its end." for k in range(paragraphs)]
    page = f"""<body><div class="links"><ul><li><a>Home</a><li><a>News</a><li><a>More</a></ul></div>
    <{outer}><h1>Title</h1><div class="lead"><p>A short lead.</p></div><div class="body">{"".join(f"<p>{b}</p>" for b in body)}</div>
    <div class="part" id="p2"><h2>Note</h2><p>See below.</p><table><tr><td>12<td>13</table></div></{outer.split()[0]}>
    <div class="legal">Acme 2024</div></body>"""
    assert main_text(page).split("\n") == ["Title", "A short lead.", *body, "Note", "See below.", "12", "13"]


@pytest.mark.parametrize("name", ["share-price", "related-work", "notice-period", "menuOptions", "header-files"])
def test_names_of_article_parts_are_no_surroundings(name):
    body = [f"Paragraph {k} goes on for a while, as they do, and then it comes to its end." for k in range(6)]
    page = f"<body><article><p>{body[0]}<p>{body[1]}<div class={name}><p>{body[2]}<p>{body[3]}</div><p>{body[4]}<p>{body[5]}</article></body>"
    assert main_text(page).split("\n") == body
    for side in ("share-buttons", "related_posts", "cookieNotice", "side-bar", "ad", "ad-slot-3"):
        assert main_text(page.replace(f"class={name}", f"class={side}")).split("\n") == body[:2] + body[4:]


@pytest.mark.parametrize("head", ["<head><title>T</title><meta charset=utf-8>", "<title>T</title>", "<html><head><link rel=x><style>p {}</style>",
                                  "<head><noscript><img src=x></noscript><script>1</script></head>", "<head><title>T</title></head><body>"])
def test_pages_without_optional_tags(head):
    assert main_text(f"<!doctype html>{head}<h1>Title</h1><p>One, two.<p>Three, and four.") == "Title\nOne, two.\nThree, and four."


def test_archives(spark):
    rows = [(1, "u1", "<p>same</p>"), (5, None, "<p>same</p>"), (3, "a\nb", "<p>same</p>"), (4, "u", None), (2, "u", "é" * 9), (None, "u", "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = read_archives(*write_archives(pages)).collect()
    assert sorted(((r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in got), key=str) == sorted(
        [(1, "revisit", 5, 11), (5, "response", None, 11), (3, "revisit", 5, 11), (4, "response", None, 0),
         (2, "response", None, 18), (None, "response", None, 1)], key=str)
    assert {len(r.payload_digest) for r in got} == {32}
    assert read_archives(*write_archives(pages.limit(0))).isEmpty()


def test_damaged_archives_are_an_error(spark):
    folder, manifest = write_archives(spark.createDataFrame([(1, "u", "<p>sound</p>")], "page_id bigint, url string, html string"))
    store, root = open_store(folder)
    path = f"{root}/files/{manifest.first().file}"
    with store.open_input_stream(path, compression=None) as source:
        record = gzip.decompress(source.read())
    with store.open_output_stream(path, compression=None) as sink:
        sink.write(gzip.compress(record.replace(b"sound", b"sOund")))  # damaged on purpose for this test
    with pytest.raises(Exception, match="damaged payload"):
        read_archives(folder, manifest).collect()


def test_toxicity_on_held_out_texts(spark, no_docs):
    rng = random.Random(1)
    plain, rude = [f"w{k}" for k in range(300)], ["blorg", "snarfle", "grubnak"]  # made-up insults
    rows = [(k, " ".join(rng.choices(plain, k=60) + rng.choices(rude, k=k % 3 == 0)), int(k % 3 == 0)) for k in range(900)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = fit(table.select("doc_id", "text"), table.where("doc_id < 700").select("doc_id", "toxic"))
    scored = score_toxicity(table.where("doc_id >= 700"), model).join(table, "doc_id")
    assert scored.where("predicted = toxic").count() >= 190
    assert score_toxicity(no_docs, model).isEmpty()
    unlabelled = fit(table.select("doc_id", "text"), table.select("doc_id", "toxic").limit(0))
    assert score_toxicity(table, unlabelled).where("score > 0").isEmpty()


def test_toxicity_thresholds_rest_on_all_labels(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE_PER_CLASS", 60)
    monkeypatch.setattr(toxicity, "SAMPLE_MAX_CHARS", 500)
    counted, count = [], toxicity._count_scores
    monkeypatch.setattr(toxicity, "_count_scores", lambda *given: counted.append(count(*given)) or counted[-1])
    rng = random.Random(3)
    plain = [f"w{k}" for k in range(100)]
    # Made-up insults; a few texts are German, and some are too long for fitting.
    rows = [(k, " ".join(rng.choices(plain, k=400 if k % 50 < 2 else 40) + ["blorg"] * (k % 2) + ["und der die"] * (k % 20 < 2)), k % 2)
            for k in range(1000)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = fit(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert counted[0][["toxic", "clean"]].to_numpy().sum() >= 1000 - 2 * 60
    german = counted[0][counted[0]["language"] == "de"]
    assert german[["toxic", "clean"]].to_numpy().sum() >= 80 and "de" in model.thresholds
    assert score_toxicity(table, model).join(table, "doc_id").where("predicted = toxic").count() >= 950
