"""Main text of pages, repair of conversations and periodic runs against plain versions on
small rows. All pages, turns and texts here are made up for the tests."""

import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from seriesflow.llm import conversations, main_text, periodic_runs

SENTENCE = "A long paragraph of the article, with commas, and more; it says a lot. It goes on for a while, as such texts do."
P = f"<p>{SENTENCE}</p>"


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            f"<body class='has-sidebar'><div id=header><h1>Site</h1></div><div class='main-menu'><a>Home</a></div><div class='text'>"
            f"<h1>Title</h1>{P * 3}<h2>Part &amp; parcel</h2>{P}<ul><li>one item</li><li>two</ul><table><tr><td>5<td>6</table></div>"
            f"<div id='comments'><p>{SENTENCE * 3}</p></div><div class=cookie-notice>We use cookies, is that all right? Yes.</div></body>",
            ["Title", *[SENTENCE] * 3, "Part & parcel", SENTENCE, "one item", "two", "5", "6"],
        ),
        (f"<div><a>Home</a> <a>News</a></div><h1>Title</h1>{P * 5}<div>2024 Someone</div>", ["Title", *[SENTENCE] * 5]),
        (f"<form><h1>T</h1>{P}<input></form><form><label>Your mail, please</label><button>Go</button></form>", ["T", SENTENCE]),
        (f"<header>Site</header><article><header><h1>T</h1></header>{P}<footer>x</footer><aside>{P}</aside></article>", ["T", SENTENCE]),
        ("<article><p>Of.</p></article><script>var a='<p>x</p>'</script><!-- y --><div style='display: none'>z</div>", ["Of."]),
        ("<p>a<b>b<br>c\n\n d &nbsp;e &lt;3<p>f <unfinished", ["ab c d e <3", "f"]),
        ("no markup", ["no markup"]), ("<nav>Home</nav>", []), (" \n ", []), ("", []), (None, []),
    ],
)
def test_the_main_text_is_found(html, blocks):
    assert main_text.main_blocks(html) == blocks


def test_broken_pages_are_read_in_time():
    for piece in ("<", "<a ", "<div>x", "<p>x", "<!--", '<a href="', "</", "&", "<b class=ad>", "<![x"):
        main_text.main_blocks(piece * 20_000)


def test_texts_of_all_pages(spark):
    pages = [(0, "u", f"<h1>T</h1>{P}", 1), (1, None, None, 2), (1, None, None, 2), (None, "u", "", 3)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, text int")
    found = sorted(map(tuple, main_text.extract_main_text(df).collect()), key=str)
    assert found == sorted([(0, "u", f"T\n\n{SENTENCE}"), (1, None, ""), (1, None, ""), (None, "u", "")], key=str)
    assert main_text.extract_main_text(df.limit(0)).count() == 0


def plain_repair(rows):
    """Faults, least cost, edits and transcript by a search over whole repairs."""
    seen, faults = set(), []
    for role, text in rows:
        rest = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not rest else "duplicate" if (role, text) in seen else "truncated" if rest[-1] not in ".!?" else None)
        seen.add((role, text))
    allowed = lambda last, role: last + role in ("s", "u", "su", "ua", "au")
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, last, out = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            return faults, cost, edits, "\n".join(out)
        if (at, last) in done:
            continue
        done.add((at, last))
        ways = [(3, "I", 0, role, "") for role in ("user", "assistant")]
        if at < len(rows):
            role, text = rows[at]
            late = 3 * (faults[at] == "truncated")
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, last, out))
            if faults[at] not in ("blank", "duplicate"):
                ways += [(late, "K", 1, role, text)] + [(3 + late, "R", 1, new, text) for new in ("user", "assistant")]
        for more, edit, step, role, text in ways:
            if allowed(last, role[:1]) and role:
                heapq.heappush(heap, (cost + more, edits + edit, at + step, role[0], (*out, f"{role}:{text}")))


def test_repairs_equal_a_search(spark):
    rng, turns, want = random.Random(3), [], {}
    for conv in range(300):
        rows = []
        for turn in sorted(rng.sample(range(12), rng.randint(1, 8))):
            role, text = rng.choice(["system", "user", "user", "assistant", "assistant", None, "tool", ""]), rng.choice(["A.", "B!", "C", " \n", None, f"{turn}?\n", ""])
            rows.append((None if turn == 0 else turn, role, text))
        turns += [(conv, *r, "x") for r in rows]
        filled = [(" " if r is None else r, " " if t is None else t) for _, r, t in rows]
        numbers = [r[0] for r in rows if r[0] is not None]
        faults, cost, edits, out = plain_repair(filled)
        want[conv] = (
            numbers[-1] - numbers[0] + 1 - len(numbers) if numbers else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(filled, filled[1:])),
            cost, edits, hashlib.sha256(out.encode()).hexdigest() if out else None,
        )
    rng.shuffle(turns)
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, audit string")
    audits = conversations.audit_conversations(df).cache()
    digests = conversations.transcript_digests(conversations.repair_conversations(df, audits))
    found = {r["conv_id"]: tuple(r)[1:] for r in audits.join(digests, "conv_id", "left").collect()}
    assert found == want


def test_a_very_long_conversation_and_no_conversation(spark):
    turns = spark.range(30_000).selectExpr("7 AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat(id, '.') AS text")
    audits = conversations.audit_conversations(turns)
    row = audits.first()
    assert (row["cost"], row["audit"]) == (0, "K" * 30_000)
    repaired = conversations.repair_conversations(turns, audits)
    assert repaired.filter("place = cast(split(text, '[.]')[0] AS long)").count() == 30_000
    none = conversations.audit_conversations(turns.limit(0))
    assert none.count() == conversations.repair_conversations(turns.limit(0), none).count() == 0


def plain_runs(words):
    """Every run by trying each period at each place."""
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            end = i
            while end + q < n and words[end] == words[end + q]:
                end += 1
            size = end - i + q
            own = lambda p: all(words[i + k] == words[i + k + p] for k in range(size - p))
            if end > i and size >= max(6, 4 * q) and not any(map(own, range(1, q))):
                found.append((i, size, q))
            i = max(end, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    rng = random.Random(1)
    for _ in range(3000):
        words = [rng.randrange(rng.choice([1, 2, 3, 5, 40])) for _ in range(rng.randint(0, 70))]
        if len(words) > 5 and rng.random() < 0.6:  # a loop from some word on, with up to two words changed
            a, p = rng.randrange(len(words)), rng.randint(1, 9)
            words = [w if i < a else words[min(a + (i - a) % p, len(words) - 1)] for i, w in enumerate(words)]
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = 0
        assert periodic_runs.runs_in(words) == plain_runs(words)


def test_runs_of_documents(spark):
    texts = [None, "", " \n ", "a b", "x " + "a b c\t" * 5 + "d", "a " * 9 + "b", "é è " * 8, "w " * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("runs", F.lit(1))
    found = {r["doc_id"]: r for r in periodic_runs.periodic_runs(docs).withColumn("longest", periodic_runs.longest_run("runs")).collect()}
    assert [found[i]["collapsed"] for i in range(8)] == ["", "", "", "a b", "x a b c d", "a b", "é è", "w"]
    assert [found[i]["longest"] and tuple(found[i]["longest"]) for i in range(8)] == [None, None, None, None, (-15, 1, 3), (-9, 0, 1), (-8, 0, 1), (-50_000, 0, 1)]
    assert found[7]["n_words"] == 50_000 and periodic_runs.periodic_runs(docs.limit(0)).count() == 0
