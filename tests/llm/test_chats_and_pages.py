"""Conversation repair, the trie of openings and page texts, over small made-up rows with odd ones among them."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from fieldroute.llm import page_text, prefix_trie, turn_repair

CHAT = "conv_id long, turn long, role string, text string, place string, depth int"


def made_up_turns(seed=0):
    """Invented chat turns: nulls, blanks, repeated turns, unfinished sentences, wrong roles, and one conversation of 150 turns."""
    r = random.Random(seed)
    rows = []
    for conv in range(60):
        for turn in range(150 if conv == 7 else r.randint(1, 7)):
            rows.append((conv, r.choice([turn, turn, turn, turn + 3, None]), r.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
                         r.choice(["Yes.", "Is it so?", "An answer. ", "cut off", " \n", "", None, f"Number {turn}.", f"Number {conv}!"]), "x", 1))
    return rows + rows[:5]


def in_turn_order(rows):
    chats = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        chats[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: sorted(turns) for conv, turns in chats.items()}


def cheapest(turns):
    """Dijkstra's algorithm over cost and edit letters."""
    follow, best, queue = {"^": "u", "s": "u", "u": "a", "a": "u"}, {}, [(0, "", 0, "^", ())]
    while queue:
        cost, edits, i, state, kept = heapq.heappop(queue)
        if i == len(turns) and state in "^a":
            return cost, edits, list(kept)
        if best.setdefault((i, state), (cost, edits)) < (cost, edits):
            continue
        after = follow[state]
        role = {"u": "user", "a": "assistant"}[after]
        heapq.heappush(queue, (cost + 5, edits + "I", i, after, (*kept, (role, ""))))
        if i < len(turns):
            fault, old, text = turns[i]
            heapq.heappush(queue, (cost + 2, edits + "D", i + 1, state, kept))
            if fault not in "bd":
                more = 5 * (fault == "t")
                if old[:1] and old[0] in (after, "s" if state == "^" else after):
                    heapq.heappush(queue, (cost + more, edits + "K", i + 1, old[0], (*kept, (old, text))))
                heapq.heappush(queue, (cost + more + 1, edits + "R", i + 1, after, (*kept, (role, text))))


def test_repairs_are_the_cheapest(spark):
    rows = made_up_turns()
    report, repaired = turn_repair.repair(spark.createDataFrame(rows, CHAT))
    found = {r.conv_id: r for r in report.collect()}
    lines = defaultdict(list)
    for r in repaired.orderBy("conv_id", "place", "step").collect():
        lines[r.conv_id].append((r.role, r.text))
    chats = in_turn_order(rows)
    assert found.keys() == chats.keys()
    for conv, turns in chats.items():
        seen, marked = set(), []
        for _, _, role, text in turns:
            shown = re.findall(r"[^\x20\x09-\x0D]", text)
            marked.append(("b" if not shown else "d" if (role, text) in seen else "." if shown[-1] in ".!?" else "t", role, text))
            seen.add((role, text))
        cost, audit, kept = cheapest(marked)
        numbers = {t for known, t, *_ in turns if known}
        pairs = [a[2][:1] + b[2][:1] for a, b in zip(turns, turns[1:])]
        faults = [f for f, *_ in marked]
        assert tuple(found[conv]) == (conv, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[faults.count(f) for f in "bdt"],
                                      sum(p not in ("su", "ua", "au") for p in pairs), cost, audit)
        assert lines[conv] == kept


def test_nothing_to_repair(spark):
    report, repaired = turn_repair.repair(spark.createDataFrame([], CHAT))
    assert report.count() == 0 and repaired.count() == 0


@pytest.mark.parametrize("upper", [prefix_trie.UPPER_NODES, 20])
def test_trie_totals(spark, monkeypatch, upper):
    monkeypatch.setattr(prefix_trie, "UPPER_NODES", upper)
    rows = made_up_turns(1) + [(100 + i, t, "user", f"shared {t}", "x", 1) for i in range(30) for t in range(i % 5)] + [(None, 1, "user", "lost", "x", 1)]
    chats = in_turn_order(r for r in rows if r[0] is not None) | {500: []}
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(chats.items()):
        path = tuple(t[2:] for t in turns)
        ends[path].append(conv)
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    want = set()
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = leaves[path] or 1
        if path:
            saved[path] += (len(members[path]) - 1) * len(path[-1][1].split())
            for totals, own in ((children, 1), (leaves, leaves[path]), (saved, saved[path])):
                totals[path[:-1]] += own
        want.add((members[path][0], len(path), members[path[:-1]][0] if path else None, len(members[path]), children[path], leaves[path], saved[path],
                  hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest()))
    turns = spark.createDataFrame(rows, CHAT)
    conversations = turns.select("conv_id").union(spark.createDataFrame([(500,)], "conv_id long"))
    got = [tuple(r) for r in prefix_trie.prefix_trie(turns, conversations).collect()]
    assert len(got) == len(want) and set(got) == want
    assert prefix_trie.prefix_trie(turns.where("false")).count() == 0


def test_queue_returns_everything_in_order_after_spills():
    queue, r = prefix_trie.SpillingQueue(most=10), random.Random(2)
    items = [(r.randint(0, 30), i) for i in range(500)]
    for item in items:
        queue.push(item)
    got = {key: sorted(queue.pop_equal((key,))) for key in range(31)}
    assert got == {key: sorted(i for i in items if i[0] == key) for key in range(31)}


def words(seed, n):
    r = random.Random(str(seed))
    return " ".join(r.choice(["river", "stone", "caf&eacute;", "letter", "a &lt; b", "seven", "window"]) for _ in range(n)) + "."


def made_up_pages():
    """Invented pages of three templates with the text each should give: semantic elements, named divs, and divs without names."""
    for i in range(12):
        paragraphs = [words((i, j), 30 + j) for j in range(1 + i % 4)]
        title, quote = f"Title {words(i, 3)}", words(("q", i), 12)
        shown = lambda *blocks: "\n".join(blocks).replace("&eacute;", "é").replace("&lt;", "<").replace("&amp;", "&")
        body = "".join(f"<p>{p}</p>" for p in paragraphs)
        yield (f"https://one.example/{i}", f"""<html><head><title>{title}</title><script>if (a > b) s = "<p>";</script></head><body><header>One</header>
            <nav><ul><li><a href=/>Home</a><li><a href=/b>More</a></ul></nav><div class="cookie-notice">We use {i} cookies</div><main><article><h1>{title}</h1>
            {body}{f'<blockquote>{quote}</blockquote>' if i % 2 else ''}<p>Share this page with everybody</p><section id=comments><p>{words(('c', i), 60)}</p></section></article></main>
            <aside>{words(('s', i), 20)}</aside><footer>&copy; One {i}</footer>""",
            shown(title, *paragraphs, *[quote] * (i % 2), "Share this page with everybody"))
        yield (f"http://two.example:80/{i}?x=1", f"""<div id="top-menu"><a href=1>one</a> <a href=2>two</a></div><div class='page-{i}'><div class="side bar sidebar">{words(('s', i), 9)}</div>
            <div class="story"><h1>{title}</h1>{body}<form><p>Your e-mail address</p><input></form></div></div><div class=footerLinks>Contact {i}</div>""", shown(title, *paragraphs))
        yield (f"http://three.example/{i}", f"""<div><ul><li><a href=1>First {i}</a></li><li><a href=2>Second</a></li></ul></div>
            <div><h1>{title}</h1><p>{'</p><p>'.join(p.replace(' ', chr(10) + ' ', 2) for p in paragraphs)}<!-- <p>no</p> --></div><div>All rights reserved</div>""", shown(title, *paragraphs))


def test_pages_of_several_templates(spark):
    made = list(made_up_pages())
    rows = [(i, url, page, "x", "y") for i, (url, page, _) in enumerate(made)]
    odd = [(100, None, "plain <b>te</b>xt", "x", "y"), (101, "http://none.example", None, "x", "y"), (102, "no address", "", "x", "y"),
           (103, "http://deep.example", "<div>" * 5000 + "<p>far down", "x", "y"), (None, "http://two.example/", None, None, None), rows[0]]
    got = page_text.main_texts(spark.createDataFrame(rows + odd, "page_id long, url string, html string, text string, wrapper string"))
    texts = defaultdict(list)
    for r in got.collect():
        texts[r.page_id].append(r.text)
    assert got.columns == ["page_id", "url", "text"] and len(texts[0]) == 2
    for i, (url, _, text) in enumerate(made):
        assert texts[i][0] == text, url
    assert [texts[i] for i in (100, 101, 102, 103, None)] == [["plain text"], [""], [""], ["far down"], [""]]
    assert page_text.main_texts(got.limit(0).selectExpr("page_id", "url", "text AS html")).count() == 0
