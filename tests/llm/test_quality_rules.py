import re
from collections import Counter, defaultdict

from ledgerlens.llm.quality_rules import Limits, corpus_quality, judge_quality, keep_good_documents
from ledgerlens.llm.tables import read_corpus

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often, repeated = Counter(windows), set()
    for i, w in enumerate(windows):
        if often[w] > 1:
            repeated.update(range(i, i + 5))
    seen, again = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated), failed


def test_measures_of_the_corpus(spark, sf001):
    texts = {r.doc_id: r.text for r in read_corpus(spark, sf001).select("doc_id", "text").collect()}
    found = {r.doc_id: r for r in corpus_quality(spark, sf001).collect()}
    assert {d: tuple(r)[1:7] for d, r in found.items()} == {d: measures(t) for d, t in texts.items()}
    assert not any(r.kept and r.base_failed for r in found.values())


def test_boilerplate_and_odd_rows(spark):
    own = lambda i: " ".join(chr(97 + i % 26) * (1 + i // 26) + "y" * k for k in range(12))
    menu = "Home About Contact Imprint Terms Privacy Help Jobs Press News 2024"
    rows = [(i, f"{own(i)}\n{menu.upper() if i % 2 else menu}\n", "a") for i in range(8)]
    rows += [(20 + i, f"{menu}\n{menu}x{i}\nmore {i}\n{menu}", "b") for i in range(3)]  # few documents: no boilerplate
    rows += [(30, f"  {menu}\nonly this", "a"), (31, own(31), "a")] + [(32, own(32) + "\n" + own(33), "a")] * 9
    rows += [(40, None, "a"), (41, "", None), (None, own(50), None), (42, "\n\n \n", "a"), (43, "word " * 30_000, "a")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, source string, found int")
    limits = Limits(line_documents=5, line_share=0.1)
    found = judge_quality(docs, limits=limits).collect()
    assert len(found) == len(rows)
    texts = defaultdict(set)
    for d, t, _ in rows:
        texts[d].add(measures(t))
    assert all((r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) in texts[r.doc_id] for r in found)
    assert {r.doc_id for r in found if r.kept} == {*range(8), 31, 32, None}
    assert next(r for r in found if r.doc_id == 30).n_words_left == 2

    kept = keep_good_documents(docs, limits)
    assert kept.columns == docs.columns
    kept = kept.collect()
    assert Counter(r.doc_id for r in kept) == Counter([*range(8), 31, *[32] * 9, None])
    assert all(r.text == own(r.doc_id) + "\n" for r in kept if r.doc_id in range(8))
    assert {r.text for r in kept if r.doc_id == 32} == {own(32) + "\n" + own(33)}
    assert keep_good_documents(docs.limit(0)).count() == 0


def test_documents_count_whatever_lines_they_share(spark):
    def words(start, n):
        return [chr(97 + k // 676 % 26) + chr(97 + k // 26 % 26) + chr(97 + k % 26) for k in range(start, start + n)]

    def copy(i):  # one word of the first line differs
        first = words(10_000, 100)
        return " ".join([*first[:i], "changed", *first[i + 1 :]]) + "\n" + " ".join(words(11_000, 60))

    template = [" ".join(words(k, 12)) for k in (0, 20, 40)]
    pages = [(i, "\n".join([*template, " ".join(words(100 + 12 * i, 12))]), "pages") for i in range(30)]
    removed = [(100 + i, f"Article {100 + i} was removed at the request of its author last year", "removed") for i in range(30)]
    copies = [(200 + i, copy(i), "copies") for i in range(30)]
    exact = [(300 + i, copy(0), "exact") for i in range(30)]
    docs = spark.createDataFrame(pages + removed + copies + exact, "doc_id bigint, text string, source string")
    left = {r.doc_id: (r.n_words_left, r.kept) for r in judge_quality(docs).collect()}
    assert {left[d] for d, _, _ in pages} == {(12, False)}
    assert {left[d] for d, _, _ in removed} == {(0, False)}
    assert {left[d] for d, _, _ in copies} == {(100, True)}  # different documents that share a line
    assert {left[d] for d, _, _ in exact} == {(160, True)}  # one document
