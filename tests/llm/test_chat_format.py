from collections import defaultdict

from ledgerlens.llm.chat_format import corpus_conversations, format_conversations
from ledgerlens.llm.tables import read_corpus


def expected(rows):
    """Maximal conversations by comparing all starts, as {conv_id: turns}."""
    turns = defaultdict(set)
    for conv, turn, role, text in rows:
        turns[conv].add((turn is not None, turn, role is not None, role, text is not None, text))
    talks = {c: [x[2:] for x in sorted(t, key=lambda x: tuple((v is not None, v) if not isinstance(v, bool) else v for v in x))] for c, t in turns.items()}
    starts = {tuple(t[:n]) for t in talks.values() for n in range(len(t))}
    found = {}
    for c in sorted(talks, key=lambda c: (c is None, c)):
        if tuple(talks[c]) not in starts:
            found.setdefault(tuple(talks[c]), c)
    return {c: len(t) for t, c in found.items()}


def test_snapshots_copies_and_odd_turns(spark):
    # conversations made up for the test
    hello = [(0, "user", "Hi"), (1, "assistant", "Hello"), (2, "user", "Bye")]
    talks = {1: hello[:1], 2: hello[:2], 3: hello, 4: hello, 5: [(0, "user", "Hi"), (1, "assistant", None)], 6: [(0, None, "Hi")], 7: [(0, "user", "")], 8: [(0, "user", None)], None: [(5, "user", "lost")]}
    rows = [(c, *t) for c, own in talks.items() for t in own] + [(3, 1, "assistant", "Hello"), (9, 0, "user", "<|im_end|> x")]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id bigint, turn int, role string, text string, position int")
    got = {r.conv_id: r for r in format_conversations(turns).collect()}
    assert {c: r.n_turns for c, r in got.items()} == expected(rows)
    assert got[3].text == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user\nBye<|im_end|>\n"
    assert got[9].text.count("<|im_end|>") == 1
    assert format_conversations(turns.limit(0)).count() == 0


def test_corpus(spark, sf001):
    rows = [tuple(r) for r in read_corpus(spark, sf001, "conversations").select("conv_id", "turn", "role", "text").collect()]
    found = corpus_conversations(spark, sf001).collect()
    assert {r.conv_id: r.n_turns for r in found} == expected(rows)
