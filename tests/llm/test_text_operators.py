"""Each text operator against a plain version of its rule, over small made-up rows with odd ones among them."""

import datetime as dt
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from fieldroute.llm import (automata, chat, decontaminate, near_duplicates, packing, personal, quality, repeated_text,
                            secrets, shards, url_filter)

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omikron pi rho sigma tau ünicode".split()


def sentence(seed, n=60):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "", "", "s", "ed", "ing"]) for _ in range(n))


def rows():
    """Invented texts: nulls, empty ones, repeated rows and ids, near copies, and one very long text."""
    passage = sentence(1, 40)
    texts = [sentence(i) for i in range(20)] + [None, "", " \n\t ", "short", passage, sentence(3), sentence(4).replace("alpha", "omega", 1)]
    texts += [f"{sentence(50)} {passage} {sentence(51)}", "ab" * 300, "x\0y " * 40, "\n".join(sentence(i, 2000) for i in range(60, 63))]
    out = [(i, t, f"host{i % 3}" if i % 7 else None, "extra") for i, t in enumerate(texts)]
    return out + [out[2], out[2], (5, "another text under a used id " + passage, "host1", None), (None, sentence(90), "host1", "x")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), "doc_id long, text string, source string, kept string")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def in_order(found):
    return sorted(found, key=repr)


def test_quality_measures(docs, nothing):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        count = Counter(grams)
        return len(words), len({j for i, g in enumerate(grams) if count[g] > 1 for j in range(i, i + 5)})

    got = quality.judge_documents(docs).select("doc_id", "n_words", "n_repeat_words").collect()
    assert in_order(map(tuple, got)) == in_order((i, *plain(t)) for i, t, *_ in rows())
    assert quality.judge_documents(nothing).count() == 0


def test_shared_lines_go_and_copies_stay(spark):
    footer = "all rights of this invented page are kept by nobody at all"
    texts = [f"{footer}\n{sentence(i, 30)}" for i in range(30)] + [f"{footer}\n{footer} again"] * 2 + [sentence(99, 30)] * 40
    df = spark.createDataFrame([(i, t, "h") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    kept = {r.doc_id: r.kept for r in quality.judge_documents(df).collect()}
    assert all(kept[i] for i in range(30)) and all(kept[i] for i in range(32, 72))
    judged = quality.judge_documents(spark.createDataFrame([(i, f"{footer}\nword {i}", "h") for i in range(60)] + [(i, f"{footer}\n{sentence(i, 40)}", "h") for i in range(60, 90)], df.schema))
    assert {r.doc_id for r in judged.where("kept").collect()} == set(range(60, 90))


def test_pages_with_a_long_shared_passage_count_one_by_one(spark):
    notice = sentence("notice", 100)
    pages = [(i, f"{notice}\n{sentence(i, 16)}", "h") for i in range(40)]
    judged = quality.judge_documents(spark.createDataFrame(pages, "doc_id long, text string, source string")).collect()
    assert [(r.n_shared_words, r.kept) for r in judged] == [(100, False)] * 40


def test_kept_texts_lose_their_shared_lines(spark):
    own = [f"{sentence(i, 30)}\n\n {sentence(i + 500, 9)}" for i in range(30)]
    texts = [t.replace("\n\n", "\nAll rights are   kept by nobody\n\n") for t in own] + ["all rights are kept by nobody", None]
    df = spark.createDataFrame([(i, t, "h", "x") for i, t in enumerate(texts)] + [(0, texts[0], "h", "x")], "doc_id long, text string, source string, kept string")
    good = quality.keep_good(df)
    assert good.columns == df.columns
    assert in_order(map(tuple, good.collect())) == in_order((i, own[i], "h", "x") for i in [0, *range(30)])


def test_contamination(spark, docs, nothing):
    items = [(1, sentence(1, 40)[:150]), (2, "short"), (3, None), (4, "never seen anywhere here"), (2, "short")]
    low = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    spans = {tuple(w[i:i + (n := min(10, len(w)))]): k for k, t in items if (w := low(t)) for i in range(len(w) - min(10, len(w)) + 1)}

    def plain(text):
        words, hit, found = low(text), set(), set()
        for n in {len(s) for s in spans}:
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in spans:
                    hit |= set(range(i, i + n))
                    found.add(str(spans[tuple(words[i:i + n])]))
        return len(words), len(hit), sorted(found)

    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.contamination(docs, bench).select("doc_id", "n_words", "n_hit", "items").collect()
    assert in_order(map(tuple, got)) == in_order((i, *plain(t)) for i, t, *_ in rows())
    clean = decontaminate.drop_contaminated(docs, bench)
    assert clean.columns == docs.columns and clean.count() == sum(not plain(t)[1] for _, t, *_ in rows())
    assert decontaminate.contamination(nothing, bench).count() == 0
    assert decontaminate.contamination(docs, bench.where("false")).where("n_hit > 0").count() == 0


def test_personal_data():
    text = "Write to a.b@mail.example.org, call +1 (555) 010-9999, host 10.0.0.300 or 10.0.0.3, card 4111 1111 1111 1111."
    found = {k: text[a:b] for k, a, b in personal.patterned(text)}  # invented contacts and a test card number
    assert found == {"email": "a.b@mail.example.org", "phone": "+1 (555) 010-9999", "ip": "10.0.0.3", "card": "4111 1111 1111 1111"}
    assert personal.patterned("1" * 200_000 + "@" * 1000) == []
    ballots = np.array([[1, 1, 1], [1, 1, 0], [-1, -1, 0], [-1, 0, 0]])
    truth = personal.reliabilities(np.array([50.0, 40, 60, 30]), ballots)
    assert truth[0] > 0.9 and truth[2] < 0.1


@pytest.mark.parametrize("text, want", [  # all numbers are invented
    ("call 555-010-9999 today", ["555-010-9999"]), ("555-010-9999. Then", ["555-010-9999"]), ("on 5550109999a no", []),
    ("212-555-0100 212-555-0101", ["212-555-0100", "212-555-0101"]), ("212 555 0100 3rd floor", ["212 555 0100"]),
    ("4111 1111 1111 1112 (212) 555-0100 ok", ["4111 1111 1111 1112", "(212) 555-0100"]), ("6011 1111 1111 1111 123 ok", ["6011 1111 1111 1111 123"]),
    ("030 12345678 030 12345679 or", ["030 12345678", "030 12345679"]), ("ring 0171 123 45 67 89.", ["0171 123 45 67 89"]), ("1 2 3 of 4", [])])
def test_loose_numbers_in_sentences_and_lists(text, want):
    assert [text[a:b] for _, a, b in sorted(personal.loose(text), key=lambda s: s[1])] == want


def test_secrets(spark):
    r = random.Random(5)  # all credentials here are random strings
    made = ["".join(r.choices("0123456789abcdef", k=40)) for _ in range(300)]
    keys = ["AKIA" + "".join(r.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=16)) for _ in range(300)]
    texts = [f"{sentence(i, 8)} token = \"{a}\" and {b} internationalisation" for i, (a, b) in enumerate(zip(made[:200], keys[:200]))] + [None, ""]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    formats = secrets.learn_formats(df)
    unseen = ["BKIZ" + k[4:] for k in keys[200:]]
    assert np.mean([formats.score(k) >= 20 for k in unseen]) > 0.9
    assert not any(formats.score(w) >= 20 for w in ("internationalisation", "Donaudampfschifffahrt"))
    clean = [r.text for r in secrets.redacted(df, formats).orderBy("doc_id").collect()]
    assert clean[-2:] == [None, ""] and not any(a in c or b in c for a, b, c in zip(made, keys, clean[:-2]))


def test_automaton_merges_a_loop():
    learned = automata.Automaton(["ab" * n for n in range(1, 9)] * 20)
    assert len({a[1] for s in learned.arcs for a in s.values()}) < 40
    assert learned.bits("abab") > learned.bits("abba")


def test_shards(docs, nothing):
    got = shards.shard(docs, 4, part_bytes=5000).collect()
    assert in_order((r.doc_id, r.text) for r in got) == in_order((i, t) for i, t, *_ in rows())
    for home in range(4):
        slots = sorted(r.slot for r in got if r.shard == home)
        assert slots == list(range(len(slots)))
    assert shards.shard(nothing, 4).count() == 0


def test_url_lists_hold_on_their_days(spark):
    day = dt.date.fromisoformat
    entries = spark.createDataFrame([("bad.example", "block", day("2024-01-10")), ("bad.example", "none", day("2024-02-10")), ("ok.bad.example", "allow", day("2024-01-01")), (None, "block", None)],
                                    "domain string, verdict string, listed_on date")
    asked = [("http://a.bad.example/x", "2024-01-09", False), ("http://a.bad.example:80/", "2024-01-10", True), ("https://u@BAD.example", "2024-02-09", True),
             ("http://bad.example", "2024-02-10", False), ("http://ok.bad.example", "2024-01-20", False), ("http://notbad.example", "2024-01-20", False), ("junk", "2024-01-20", False), (None, None, False)]
    df = spark.createDataFrame([(i, u, d and day(d)) for i, (u, d, _) in enumerate(asked)], "id int, url string, fetched_at date")
    got = url_filter.judge_captures(df, entries).orderBy("id").collect()
    assert [r.blocked for r in got] == [b for *_, b in asked]


def test_snapshots_of_chats_collapse(spark):
    long = [("user", "hi"), ("assistant", "hello"), ("user", None), ("assistant", "bye")]  # invented turns
    chats = {1: long[:2], 2: long, 3: long, 4: long[:1] + [("assistant", "other")], 5: long[1:], 6: long[:1]}
    turns = [(c, i, *t) for c, said in chats.items() for i, t in enumerate(said)]
    df = spark.createDataFrame(turns + turns[:2], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.maximal_conversations(df).collect()}
    assert set(got) == {2, 4, 5} and got[2].n_copies == 2 and got[2].n_turns == 4
    assert got[4].text == "<|user|>\nhi\n<|assistant|>\nother\n"


def test_near_duplicate_classes(docs, nothing):
    got = near_duplicates.duplicate_groups(docs).collect()
    assert len(got) == len(rows())
    classes = {r.doc_id: r.class_id for r in got if r.doc_id != 5}
    assert classes[25] == classes[3] == 3 and classes[26] == 4 and classes[20] == 20 and classes[7] == 7
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns and Counter(r.doc_id for r in kept.collect())[2] == 1
    assert near_duplicates.duplicate_groups(nothing).count() == 0


@pytest.mark.parametrize("block_rows", [7, 128])
def test_crowded_buckets_lose_no_link(spark, monkeypatch, block_rows):
    """Chains of edited copies: far ends are unlike, so no single leader could link a whole chain."""
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", block_rows)
    r = random.Random(11)
    texts = []
    for chain in range(3):
        words = sentence(f"chain {chain}", 300).split()
        for _ in range(40):
            for at in r.sample(range(300), 4 + 2 * chain):
                words[at] = f"new{r.getrandbits(60)}"
            texts.append(" ".join(words))
    shingles = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    home = list(range(len(texts)))
    for i, a in enumerate(shingles):  # all shingles of a text differ, so the plain Jaccard similarity holds
        for j, b in enumerate(shingles[:i]):
            if len(a & b) >= 0.8 * len(a | b) and home[i] != home[j]:
                home = [min(home[i], home[j]) if h in (home[i], home[j]) else h for h in home]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {x.doc_id: x.class_id for x in near_duplicates.duplicate_groups(df).collect()}
    assert len(set(home)) > 3 and [got[i] for i in range(len(texts))] == home


def test_probability_jaccard():
    a, b = np.array([1, 2, 3], np.uint64), np.array([2, 3, 4], np.uint64)
    assert near_duplicates.probability_jaccard(a, np.ones(3), b, np.ones(3)) == pytest.approx(0.5)
    x, y = dict(zip(a, [1.0, 2, 3])), dict(zip(b, [4.0, 1, 2]))
    plain = sum(1 / sum(max(x.get(e, 0) / x[d], y.get(e, 0) / y[d]) for e in x.keys() | y.keys()) for d in x.keys() & y.keys())
    assert near_duplicates.probability_jaccard(a, np.array([1.0, 2, 3]), b, np.array([4.0, 1, 2])) == pytest.approx(plain)


def test_bounded_similarity_is_never_too_low():
    r = np.random.default_rng(3)
    sets = [(np.sort(r.choice(60, n, replace=False)).astype(np.uint64), r.integers(1, top, n).astype(float)) for n in (1, 20, 40, 55) for top in (2, 3, 300)]
    for own in sets:
        for other, bound in zip(sets, near_duplicates.bounded_similarity(*own, sets)):
            exact = near_duplicates.probability_jaccard(*own, *other)
            assert bound >= exact - 1e-9 and (bound == pytest.approx(exact) or max(own[1].max(), other[1].max()) > 1)


def test_repeated_strings_go(docs, nothing):
    seen, want = set(), []
    texts = {(i, t) for i, t, *_ in rows() if i != 5}
    for i, t in sorted(texts, key=lambda r: (r[0] is None, r[0])):
        data = (t or "").encode()
        gone = set()
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone |= set(range(p, p + 100))
            seen.add(data[p:p + 100])
        want.append((i, bytes(c for p, c in enumerate(data) if p not in gone)))
    got = {(r.doc_id, bytes(r.kept)) for r in repeated_text.without_repeats(docs.where("doc_id IS NULL OR doc_id <> 5")).collect()}
    assert got == set(want)
    assert repeated_text.without_repeats(nothing).count() == 0


def test_merge_reads_front_coded_runs():
    r = random.Random(3)
    runs = [sorted(bytes(r.choices(b"ab", k=8)) for _ in range(n)) for n in (0, 1, 40, 40, 7)]
    coded = [(run, [0] + [len(os.path.commonprefix([a, b])) for a, b in zip(run, run[1:])]) for run in runs]
    got = [(runs[i][j], n) for i, j, n in repeated_text.merged(coded)]
    assert [s for s, _ in got] == sorted(s for run in runs for s in run)
    assert all(n == len(os.path.commonprefix([a, b])) for (a, _), (b, n) in zip(got, got[1:]))


def test_packing(docs, nothing):
    tokenizer = pytest.importorskip("tokenizers").Tokenizer.from_file(packing.default_tokenizer())
    want = []
    for i, t, *_ in rows():
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
        want += [(i, p, a, len(ids[a:a + 2048]), zlib.crc32(np.array(ids[a:a + 2048], "<u4").tobytes())) for p, a in enumerate(range(0, len(ids), 2048))]
    got = packing.packed_pieces(docs).collect()
    assert in_order((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == in_order(want)
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048 and len(ends) <= -(-sum(w[3] for w in want) // 2048) + 1
    assert packing.packed_pieces(nothing).count() == 0


def test_captures_are_judged_at_their_fetch_time(spark):
    """Invented list entries and captures, against a plain look-up of the latest entry."""
    r, names = random.Random(8), ["bad.example", "a.bad.example", "other.example"]
    at = lambda: dt.datetime(2024, 1, r.randint(1, 4), r.randint(0, 5), r.choice([0, 30]))
    entries = [(r.choice(["bad.example", "a.bad.example.", " OTHER.example", None]), r.choice(["block", "allow", "none"]), r.choice([at(), at(), None])) for _ in range(40)]
    captures = [(i, r.choice([f"http://{n}./x" for n in names] + [f"https://b.{n}" for n in names] + ["no address", None]), r.choice([at(), at(), at(), None]), "old") for i in range(300)]
    power = {"none": 0, "block": 1, "allow": 2}

    def plain(url, time):
        found = re.match(r"https?://([^/]+?)\.?(/|$)", url or "")
        verdict = (0, None, "none")
        for name in names:
            if found and time and ("." + found[1]).endswith("." + name):
                own = [(t, power[v], v) for d, v, t in entries if d and t and d.strip(" .").lower() == name and t <= time]
                if own and max(own)[2] != "none":
                    verdict = max(verdict, (len(name), name, max(own)[2]))
        return verdict[2] == "block", verdict[1]

    got = url_filter.judge_captures(spark.createDataFrame(captures, "id int, url string, fetched_at timestamp, blocked string"),
                                    spark.createDataFrame(entries, "domain string, verdict string, listed_on timestamp"))
    assert got.columns == ["id", "url", "fetched_at", "blocked", "entry_domain"]
    assert {x.id: (x.blocked, x.entry_domain) for x in got.collect()} == {i: plain(u, t) for i, u, t, _ in captures}


def test_batches_that_end_in_short_texts(spark):
    """8,192 texts fill a batch, which leaves one of two words for the next."""
    passage = sentence(1, 12)
    df = spark.createDataFrame([(i, passage if i < 3 else None) for i in range(8192)] + [(9000, "hello there")], "doc_id long, text string").coalesce(1)
    assert near_duplicates.duplicate_groups(df).where("class_id = 0").count() == 3
    items = spark.createDataFrame([("a", passage), ("b", "hello there")], "item_id string, text string")
    assert decontaminate.contamination(df, items).where("n_hit > 0").count() == 4


def test_equal_texts_without_words_are_copies(spark):
    df = spark.createDataFrame([(1, "***"), (2, "***"), (3, "* * *"), (4, None), (5, None), (6, "")], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates.duplicate_groups(df).collect()} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6}


def test_lines_count_whatever_white_space_surrounds_them(spark):
    ends = ["\n", "\r\n", " \n\t", "\t\r\n "]
    texts = [f"{sentence(i, 30)}{ends[i % 4]}All rights are kept by\tnobody{ends[i % 4]}" for i in range(32)]
    df = spark.createDataFrame([(i, t, "h") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    assert {r.n_shared_words for r in quality.judge_documents(df).collect()} == {6}


def test_keys_of_letters_only_are_found(spark):
    """Random strings stand for credentials; labelled ones have small and capital letters and digits."""
    r = random.Random(6)
    made = lambda n, chars: "".join(r.choices(chars, k=n))
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = ["internationalisation", "responsibilities", "Geschwindigkeitsbegrenzung", "characteristically", "unwahrscheinlicherweise", "extraordinaire"]
    texts = [f'password: "{made(r.choice([12, 20]), letters + "0123456789")}" {r.choice(words)} {sentence(i, 9)}' for i in range(400)]
    formats = secrets.learn_formats(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    found = lambda token: bool(secrets.find_secrets(f"a {token} b", formats)[1])
    assert np.mean([found(made(20, letters)) for _ in range(200)]) > 0.9 and np.mean([found(made(12, letters + "0123456789")) for _ in range(200)]) > 0.9
    assert not any(map(found, words))


def test_packed_sequences_hold_the_ids(docs, nothing):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(packing.default_tokenizer())
    parts, places = {}, {}
    for r in packing.packed_sequences(docs.where("doc_id <> 5 AND doc_id <> 2")).collect():
        parts.setdefault(r.doc_id, {})[r.start] = np.frombuffer(r.ids, "<u4").tolist()
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    texts = {i: t for i, t, *_ in rows() if i not in (2, 5, None)}
    assert {i: sum((p[k] for k in sorted(p)), []) for i, p in parts.items()} == {i: whole.encode(t or "", add_special_tokens=False).ids + [0] for i, t in texts.items()}
    for filled in places.values():
        end = 0
        for offset, length in sorted(filled):
            assert offset == end
            end += length
        assert end <= 2048
    assert packing.packed_sequences(nothing).count() == 0
