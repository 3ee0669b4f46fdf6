"""Line operators against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from formcast.llm.common_lines import drop_common_lines, line_bitmaps
from formcast.llm.quality_rules import keep_good_documents, quality_verdicts, text_counts
from tests.llm.texts import SCHEMA, odd_rows, prose


def rows_with_shared_lines(seed):
    rng = random.Random(seed)
    common = ["All rights reserved.", "  ALL rights Reserved.\t", "Über uns", "über uns", "", " \x0b", "x"]
    rows = []
    for i, text in prose(rng, 80):
        lines = text.split("\n")
        for _ in range(rng.randrange(4)):
            lines.insert(rng.randrange(len(lines) + 1), rng.choice(common))
        rows.append((i, "\n".join(lines)))
    return rows + odd_rows() + [(950, "\n".join(["own line", "x"] * 100))]


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))


def test_common_lines_equal_plain_count(spark):
    rows = rows_with_shared_lines(1)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).repartition(4)
    found = defaultdict(set)
    for row in rows:
        for line in (row[1] or "").split("\n"):
            found[key(line)].add(row)
    for least, chars in ((10, 1), (3, 5), (1, 1)):
        expected = []
        for i, text in rows:
            lines = (text or "").split("\n")
            left = [x for x in lines if len(key(x)) < chars or len(found[key(x)]) < least]
            expected.append((i, "x", "\n".join(left), len(lines), len(lines) - len(left)))
        got = drop_common_lines(docs, least, chars).select("doc_id", "doc_key", "text", "n_lines", "n_dropped")
        assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_no_python_on_executors(spark):
    docs = spark.createDataFrame([(1, "a", "")], SCHEMA)
    plan = drop_common_lines(docs)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas", plan)


def test_first_occurrences_come_from_sorted_ranges(spark):
    docs = spark.createDataFrame([(1, "a\nb\na", "")], SCHEMA)
    plan = line_bitmaps(docs, min_documents=1)._jdf.queryExecution().executedPlan().toString()
    order = r"h1#\d+L? ASC NULLS FIRST, h2#\d+L? ASC NULLS FIRST, doc_id#\d+L? ASC NULLS FIRST, doc_key#\d+L? ASC NULLS FIRST"
    assert re.search(rf"Window \[lag\(position.*\n.*Sort \[{order}, position#\d+ ASC NULLS FIRST\], false", plan)
    assert re.search(rf"Exchange rangepartitioning\({order}", plan) and plan.count("Generate posexplode") == 0


def slow_counts(text, window=8):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i:i + window]) for i in range(len(words) - window + 1))
    inside = {j for i in range(len(words) - window + 1) if runs[tuple(words[i:i + window])] > 1
              for j in range(i, i + window)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(inside)


def test_text_counts(spark):
    rows = rows_with_shared_lines(2)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).repartition(4)
    got = sorted((tuple(r)[2:] for r in text_counts(docs).collect()))
    assert got == sorted(slow_counts(t) for _, t in rows)


def test_menu_pages_go_and_copies_stay(spark):
    body = "a page with enough words to pass every rule that looks at one text alone and tells a short story of rain {}"
    menu = "home products about contact imprint search basket account language help terms privacy and more links to all other pages of this shop"
    rows = [(i, f"{body.format(i)}\n{menu}", "shop") for i in range(30)]
    rows += [(100 + i, f"only {i}\n{menu}", "shop") for i in range(5)]
    rows += [(200 + i, "\n".join(" ".join(f"w{k}{j}" for j in range(9)) for k in range(9)), "shop")
             for i in range(40)]
    rows += [(300, f"only this\n{menu}", "other"), (301, f"no host\n{menu}", None), (302, None, "shop")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.kept for r in quality_verdicts(docs).collect()}
    assert {i for i, k in kept.items() if not k} == {100, 101, 102, 103, 104, 302}
    assert keep_good_documents(docs).columns == docs.columns
    assert {r.doc_id for r in keep_good_documents(docs).collect()} == {i for i, k in kept.items() if k}


def test_host_lines_count_wherever_they_stand(spark):
    header = "welcome to the shop of all shops with the widest choice of shoes"
    menu = "home products about contact\nbasket account language help terms\nprivacy and links to all other pages"
    rows = [(i, f"{header}\n{' '.join(f'word{i}x{k}' for k in range(60))}\n\nall rights reserved\n{menu}", "shop")
            for i in range(15)]
    rows += [(100 + i, f"{header}\nonly {i}\n\nall rights reserved\n{menu}", "shop") for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    verdicts = {r.doc_id: r for r in quality_verdicts(docs).collect()}
    assert {i for i, r in verdicts.items() if r.kept} == set(range(15))
    shared = len(header) + len("all rights reserved") + len(menu.replace("\n", ""))
    assert {r.removed_chars for r in verdicts.values()} == {shared}


def test_host_lines_match_across_line_endings(spark):
    notice = "all rights reserved by the owners of this shop"
    rows = [(i, f"page {i}{end}{notice}{end}", "shop") for i in range(24) for end in ["\r\n" if i % 2 else "\n"]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.removed_chars for r in quality_verdicts(docs).collect()} == {len(notice)}


def test_kept_texts_lose_the_lines_of_their_host(spark):
    own = "\n".join(f"line {k} of {{0}} with{k} some{k} own{k} words{k} {{0}}" for k in range(5))
    rows = [(i, f"Menu of the shop\n\n{own.format(i)}\n menu of the shop\t", "shop") for i in range(25)]
    rows += [(100, f"Menu of the shop\n{own.format(100)}", "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    expected = {i: f"\n{own.format(i)}" for i in range(25)} | {100: rows[-1][1]}
    assert {r.doc_id: r.text for r in keep_good_documents(docs).collect()} == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert quality_verdicts(docs).count() == 0 and drop_common_lines(docs).count() == 0
