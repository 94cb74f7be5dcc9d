"""Near-duplicate groups and repeated passages against brute force on small corpora with odd rows."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from ledgerlink.llm.lines import repeated_lines, without_repeated_lines
from ledgerlink.llm.simhash import fingerprint, linked_groups, near_duplicate_groups
from ledgerlink.operators.components import connected_components


def _slow_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in words.translate(dict.fromkeys([*range(9, 14)], " ")).split(" ") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64(" ".join(words[i : i + 3]).encode(), seed=42).intdigest() for i in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def _groups(pairs, nodes):
    head = {n: n for n in nodes}
    for _ in nodes:
        for a, b in pairs:
            head[a] = head[b] = min(head[a], head[b])
    return head


def test_fingerprint():
    for text in (None, "", " \t\n", "One", "One two", "ÀB c\x0bd e", "a b c " * 50, "x y z w"):
        assert fingerprint(text, 3) == _slow_fingerprint(text)


def test_groups_in_tiles_equal_all_pairs():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    prints = np.unique(np.concatenate([base ^ np.uint64(1 << int(b)) ^ np.uint64(1 << int(c)) for b, c in rng.integers(0, 12, (20, 2))]))
    found = linked_groups(prints, 2)
    near = np.argwhere(np.bitwise_count(prints[:, None] ^ prints[None]) <= 2).tolist()
    want = _groups(near, range(len(prints)))
    assert len({(want[i], int(found[i])) for i in range(len(prints))}) == len(set(want.values())) == len(set(found.tolist()))


def test_near_duplicates_with_odd_rows(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(12)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(20 + i, t.upper()) for i, t in enumerate(texts[:4])]
    rows += [(40 + i, texts[5] + f" {w}") for i, w in enumerate(words[:25])]
    rows += [(90, None), (91, ""), (92, " \n"), (93, "w1"), (93, "w1"), (None, texts[0])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component_id string")
    got = near_duplicate_groups(df, 3, 2).collect()
    assert len(got) == len(rows)
    prints = [_slow_fingerprint(t) for _, t in rows]
    near = [(a, b) for a in range(len(rows)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 2]
    head = _groups(near, range(len(rows)))
    least = {h: min(rows[i][0] for i in head if head[i] == h and rows[i][0] is not None) for h in set(head.values())}
    want = sorted((str(rows[i][0]), prints[i], least[head[i]]) for i in head)
    assert sorted((str(r.doc_id), r.fingerprint % (1 << 64), r.component_id) for r in got) == want
    assert near_duplicate_groups(df.limit(0), 3, 2).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 60)] + [(3, 3)]
    got = {r.node: r.head for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(101, 161)} | {i: 5 for i in range(6, 60)}


def _slow_repeats(documents, min_words):
    lines, removed, seen = {}, set(), {}
    for doc, text in documents:
        if text is not None:
            lines[doc] = [(i, line.strip()) for i, line in enumerate(text.split("\n")) if line.strip()]
    for doc in sorted(lines):
        for a in range(len(lines[doc])):
            for b in range(a, len(lines[doc])):
                run = tuple(line for _, line in lines[doc][a : b + 1])
                if len(" ".join(run).split()) >= min_words and seen.setdefault(run, (doc, a)) != (doc, a):
                    removed.update((doc, i) for i in range(lines[doc][a][0], lines[doc][b][0] + 1))
    return removed


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(3)
    phrases = ["a", "b c", "d e f", "g", "", "  h i j k l m ", "n\to"]
    rows = [(i, "\n".join(rng.choices(phrases, k=rng.randrange(12)))) for i in range(40)] + [(50, None)]
    got = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    assert {(r.doc_id, i) for r in got for i in r.removed} == _slow_repeats(rows, 8)


def test_only_later_copies_lose_lines(spark):
    passage = "\n".join(f"line {i} of a passage that several documents share with each other" for i in range(6))
    rows = [(1, f"first\n{passage}\nend"), (2, f"{passage}\nown end"), (3, passage), (4, "first\nend"), (5, None), (6, ""), (None, "alone")]
    df = spark.createDataFrame([(*r, 7, "kept") for r in rows], "doc_id long, text string, removed_lines int, removed string")
    got = without_repeated_lines(df).collect()
    assert {r.doc_id: (r.text, r.removed_lines, r.removed) for r in got} == {
        1: (rows[0][1], 0, "kept"), 2: ("own end", 6, "kept"), 3: ("", 6, "kept"), 4: ("first\nend", 0, "kept"),
        5: (None, 0, "kept"), 6: ("", 0, "kept"), None: ("alone", 0, "kept"),
    }


def test_short_lines_go_where_many_documents_share_them(spark):
    notice, phrase, menu = "Please read the notice on the use of this text", "Thank you very much", "Home\nNews and weather\nContact us\nTerms of use"
    rare = "Only a few of the documents have this one line"
    rows = [(i, f"own text {i}\n{notice}\n{i} more\n{phrase}\n{i} words\n{menu}") for i in range(25)]
    rows += [(100 + i, f"{rare}\nclean text {i}\n{phrase}") for i in range(19)]
    rows += [(200, "\n".join(f"This line stands many times in one document alone\n{i}" for i in range(30))), (None, f"{notice}\nfirst"), (None, f"second\n{notice}")]
    got = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = sorted((r.doc_id, r.text) for r in got if r.doc_id is not None)
    assert found == [(i, f"own text {i}\n{i} more\n{phrase}\n{i} words" + f"\n{menu}" * (i == 0)) for i in range(25)] + rows[25:45]
    texts = [r.text for r in got if r.doc_id is None]
    assert sorted(t.replace(notice, "").strip() for t in texts) == ["first", "second"] and sum(notice in t for t in texts) == 1
