"""Operators that judge rows one by one, and those that group them, against plain Python on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from chronofold.llm import line_cleaning, line_templates, main_text, mixing, simhash, token_files, toxicity, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = " ".join(f"word{i} runs" for i in range(40)) + "."
TEXTS = [None, "", "  \n\t", "one", "A b a b a b", PROSE, PROSE, PROSE + "\n" + "x### y!! z$$$ " * 40, "menu | a | b | c\n" + PROSE,
         "é ü\u00a0ß " * 30, "same line here\nsame line here\n" + PROSE, "long " * 20_000, "word## " * 60]
SCHEMA = "doc_id long, text string, source string, lang string, score string, size string, kept string"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, [None, "a", "b"][i % 3], "en", "own", "own", "own") for i, t in enumerate(TEXTS)], SCHEMA)


def _measures(text):
    found = WORD.findall(text or "")
    at = defaultdict(list)
    for i in range(len(found) - 2):
        at[tuple(found[i:i + 3])].append(i)
    covered = {p for places in at.values() if len(places) > 1 for i in places for p in (i, i + 1, i + 2)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


def test_line_cleaning_measures_and_verdicts(docs):
    rows = {r.doc_id: r for r in line_cleaning.document_quality(docs).collect()}
    for i, text in enumerate(TEXTS):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _measures(text)
    assert rows[5].kept and rows[8].kept and rows[10].kept
    assert not rows[12].kept and not rows[7].kept and not rows[0].kept and rows[0].base_failed
    cleaned = {r.doc_id: r.clean_text for r in line_cleaning.clean_lines(docs).collect()}
    assert cleaned[8] == PROSE and cleaned[0] == ""
    assert line_cleaning.document_quality(docs.limit(0)).count() == 0


def test_mix_gives_each_source_its_target_to_the_word(docs):
    rows = mixing.mixed_sizes(docs, block_words=16).collect()
    again = mixing.mixed_sizes(docs.repartition(3), block_words=16).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again)) and len(rows) == len(TEXTS)
    taken, target = defaultdict(int), {}
    for r in rows:
        assert r.size == len(WORD.findall(TEXTS[r.doc_id] or "")) and r.taken <= 3 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sum(target.values()) == pytest.approx(sum(r.size for r in rows))
    assert mixing.mixed_sizes(docs.limit(0)).count() == 0
    # Any stretch of the schedule holds the sources near their shares, so each source's slots are spread over it.
    slots = {s: sorted({x for r in rows if r.source == s for x in r.slots}) for s in target}
    n = len({x for own in slots.values() for x in own})
    for own in slots.values():
        for end in range(50, n, 50):
            assert abs(sum(x < end for x in own) - end * len(own) / n) <= 4
    assert all(bool(r.slots) == (r.taken > 0) for r in rows)


def test_mixed_texts_hold_the_words_taken_also_of_repeated_rows(docs):
    doubled = docs.union(docs.where("doc_id in (5, 8)"))
    words = sum(len(WORD.findall(r.text)) for r in mixing.mixed_texts(doubled, 16).collect())
    _, pieces = mixing.mix_documents(doubled, 16)
    assert words == pieces.groupBy().sum("words").first()[0]


def _fingerprint(text):
    found = (text or "").encode().lower().split()
    shingles = [b" ".join(found[i:i + 3]) for i in range(len(found) - 2)] or ([b" ".join(found)] if found else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints_and_groups(docs):
    assert all(simhash.fingerprint(t) == _fingerprint(t) for t in TEXTS)
    rows = {r.doc_id: r for r in simhash.document_components(docs).collect()}
    assert rows[2].component_id == 0 and rows[2].fingerprint == "0" * 16 and rows[6].component_id == 5
    assert all(int(rows[i].fingerprint, 16) == _fingerprint(t) for i, t in enumerate(TEXTS))
    left = simhash.drop_near_duplicates(docs.union(docs.where("doc_id = 3")))
    assert sorted(r.doc_id for r in left.collect()) == sorted({r.component_id for r in rows.values()})
    assert left.columns == docs.columns and simhash.document_components(docs.limit(0)).count() == 0


def test_one_row_of_each_text_stays_also_where_doc_ids_repeat(spark):
    a, b, c, d = [" ".join(f"{x}{i}" for i in range(60)) for x in "abcd"]
    rows = [(1, a), (5, a), (5, b), (7, b), (9, c), (9, d), (9, d)]
    left = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, left)) == [(1, a), (5, b), (9, c), (9, d)]


def test_close_links_find_every_pair_of_two_bits(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 30)
    values = {int(c) ^ sum({1 << int(b) for b in rng.integers(0, 63, n)}) for c in centres for n in (0, 1, 2, 3, 4)}
    links = simhash.close_links(spark.createDataFrame([(v,) for v in values], "fp long"))
    roots = {r.node: r.root for r in simhash.connected_components(links).collect()}
    own = {v: v for v in values}
    for _ in values:  # the least value over direct links, until nothing changes
        new = {v: min(own[u] for u in values if (u ^ v).bit_count() <= 2) for v in values}
        if new == own:
            break
        own = new
    assert {v: roots.get(v, v) for v in values} == own


def test_large_groups_link_as_small_ones_do(monkeypatch):
    rng = np.random.default_rng(1)
    values = np.unique(rng.integers(0, 1 << 14, 900).astype(np.uint64))
    looked_up = simhash.link_group(values, list(range(14)), 2)
    monkeypatch.setattr(simhash, "PAIRWISE", 10_000)
    assert (looked_up == simhash.link_group(values, list(range(14)), 2)).all()


def test_toxicity_folds_and_excuses():
    assert toxicity.fold("You 1D10T$$$, stup1d сlоwn") == " you idiot$$$  stupid clown "
    matcher = toxicity.Matcher({" trash ": 5.0, " idi": 4.0}, ("trash can",))
    assert matcher.density("Put it in the trash can.") == 0 and matcher.density(None) == 0
    assert matcher.density("TR4SH!") > matcher.density("trash " + "fine " * 200) > 0


def test_excused_phrases_equal_a_check_of_all_pairs():
    entries, phrases = {" trash ": 5.0, " can": 3.0, " idi": 4.0}, ("trash can", "can do", "the trash can idiom")
    matcher, rng = toxicity.Matcher(entries, phrases), np.random.default_rng(3)
    for _ in range(200):
        text = toxicity.fold(" ".join(rng.choice(["the", "trash", "can", "do", "idiom", "idiot"], 30)))
        spans = [(m.start(), m.start() + len(p)) for p in map(toxicity.fold, phrases) for m in re.finditer(f"(?={re.escape(p)})", text)]
        total = sum(w for e, w in entries.items() for m in re.finditer(f"(?={re.escape(e)})", text)
                    if not any(a <= m.start() and m.start() + len(e) <= b for a, b in spans))
        assert matcher.density(text) == pytest.approx(np.log1p(1000 * total / max(len(toxicity.fold(text)), 200)))


def test_toxicity_learns_words_from_labels(spark):
    # Insults and labels are made up for the test.
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(rng.choice(["red", "blue", "green", "old", "new"], 30)) + f" tag{i} number{i * 7}" + (" you zorgle" if i % 4 == 0 else ""),
             int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.document_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic")).join(docs, "doc_id").collect()
    assert all(r.predicted == r.toxic and 0 <= r.score <= 1 for r in scored if r.held_out)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in scored)
    nothing = toxicity.document_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic").limit(0))
    assert nothing.where("score is null").count() == 0


def test_archives_return_every_capture(spark, scratch):
    big = "<p>" + "é" * 600
    pages = [(1, "http://a.example/x?y=1", big), (2, None, big), (3, "b", "small"), (4, "b", "small"), (5, "c", None), (6, "d\r\ne", "")]
    rows = {r.page_id: r for r in warc.captured_pages(spark.createDataFrame(pages, "page_id long, url string, html string"),
                                                      f"file://{scratch}").collect()}
    for key, _, html in pages:
        body = (html or "").encode()
        assert (rows[key].payload_bytes, rows[key].payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
    assert [(k, rows[k].record_type, rows[k].refers_to) for k in (1, 2, 3)] == [
        (1, "revisit", 2), (2, "response", None), (3, "response", None)]


def test_archives_keep_rows_that_repeat_and_rows_without_an_id(spark, scratch):
    big, other = "<p>" + "x" * 1200, "<p>" + "y" * 1200
    pages = [(1, "a", big), (1, "b", big), (1, "c", other), (2, "d", "s"), (2, "d", "s"), (None, "e", big), (None, "f", None), (None, "f", other * 2)]
    table = spark.createDataFrame([(*p, "own") for p in pages], "page_id long, url string, html string, digest string")
    rows = warc.captured_pages(table, f"file://{scratch}").collect()
    assert sorted((str(r.page_id), r.url, r.payload_bytes) for r in rows) == sorted((str(i), u, len(h or "")) for i, u, h in pages)
    shared = [r for r in rows if r.payload_digest == hashlib.sha1(big.encode()).hexdigest()]
    assert sorted((r.record_type, r.refers_to) for r in shared if r.record_type == "revisit") == [("revisit", 1)] * 2
    assert sum(r.record_type == "response" for r in rows) == 6
    assert warc.captured_pages(table.limit(0), f"file://{scratch}/none").count() == 0


def test_lines_that_only_mention_a_notice_stay(spark):
    lines = ["She read more novels than her brother.", "Click here to read more", "All rights reserved.", "The thread moreover broke."]
    got = line_cleaning.clean_lines(spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")).first()
    assert got.clean_text == "\n".join([lines[0], lines[3]])


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_token_files_round_trip(spark, docs, scratch, monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    more = ["It's, the <|ENDOFTEXT|> <|endoftext|>, x|y.", "ΑΣ. Café, éa., ...a,, 12.5, y'all's.", " A b\x1cC\x85d."]
    texts = TEXTS + more
    table = docs.select("doc_id", "text").union(spark.createDataFrame([(len(TEXTS) + i, t) for i, t in enumerate(more)], "doc_id long, text string"))
    rows = token_files.read_documents(token_files.write_token_files(table, path, f"file://{scratch}")).orderBy("doc_id").collect()
    start = 0
    for r, text in zip(rows, texts, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(r)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_main_text_of_pages(spark):
    page = ('<html><head><title>t</title></head><body><nav>menu</nav><div class="post-{n}"><h1>A &amp;amp; B</h1><p>One<br>two<p>three '
            '<b>four</b></div><div class="comments"><p>nice</p></div><footer>f</footer><script>"</p>"</script></body></html>')
    rows = [(i, "http://h.example/", page.format(n=i)) for i in range(3)] + [(7, None, None), (8, "x", "a < b"), (9, "x", "<p>cut <a hre")]
    got = {r.page_id: r.text for r in main_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: "A &amp; B\nOne two\nthree four" for i in range(3)} | {7: "", 8: "a < b", 9: "cut"}


def test_lines_of_a_template_are_dropped(spark):
    rows = [(i, f"Report {i} was written by user{i} on {host}\n{host} says what no other document has to say") for i, host in enumerate(["alpha", "beta", "gamma"])]
    rows += [(9, None), (10, ""), (11, "a line that nobody else has\nShort.")]
    rules = line_templates.TemplateRules(least_fixed=0.8)
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"), rules).collect()}
    assert got[0].text.startswith("alpha says") and got[0].n_dropped == 1 and got[9].text is None and got[11].n_dropped == 0


@pytest.mark.parametrize("n", [100, 10_000])
def test_templates_of_two_word_fields_are_dropped_at_any_size(spark, n):
    rng = np.random.default_rng(6)
    letters = [a + b for a in "abcdefghijklmnopqr" for b in "abcdefghijklmnopqr"][:300]
    rows = [(i, f"This story was filed by N{letters[a]} from c{letters[b]} for our readers\nown{i}") for i, (a, b) in enumerate(rng.integers(0, 300, (n, 2)))]
    got = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert got.where("n_dropped = 1 and text = concat('own', doc_id)").count() == n


def test_short_lines_recur_by_share_and_long_ones_from_two_documents(spark):
    long, copied = (" ".join(f"{w}{c}" for c in "abcdefghijklmnopqrstuvwxyz") for w in ("x", "y"))
    texts = {i: f"All rights reserved.\n\nown{i}\n{i} comments\n}}" for i in range(5)}
    texts |= {5: f"{long}\n" + "first " * 40, 6: "second " * 40 + f"\n{long}", 7: f"{copied}\nseven", 8: f"{copied}\neight", 9: "Twice.", 10: "Twice."}
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()}
    assert got == texts | {i: f"\nown{i}\n}}" for i in range(5)} | {5: "first " * 40, 6: "second " * 40}


@pytest.mark.parametrize("wrapper", ["content has-sidebar", "post-header-fixed"])
def test_main_text_inside_wrappers_named_after_surroundings(wrapper):
    for tag in ("article", "div"):
        page = main_text.parse(f'<body><div class="{wrapper}"><{tag}><p>The whole text.</p></{tag}><div class="sidebar">links</div></div></body>')
        assert page.text(page.best()) == "The whole text."
    page = main_text.parse('<body><article>Short.</article><div class="comments-area"><article>A much longer comment.</article></div></body>')
    assert page.text(page.best()) == "Short."


@pytest.mark.parametrize("html, text", [
    ('<article><h1>Title</h1><p>Lead</p><div class="body">A much longer text.</div></article>', "Title\nLead\nA much longer text."),
    ('<main><section class="a">The first and longest.</section><section class="b">Second.</section></main>', "The first and longest.\nSecond."),
    ('<body><div class="post"><h2>Title</h2><div class="w-1/2">A text.</div></div><div><a href="/">Other pages of this site</a></div></body>', "Title\nA text."),
])
def test_main_text_is_the_whole_article(html, text):
    page = main_text.parse(html)
    assert page.text(page.best()) == text


def test_deep_pages_take_memory_in_proportion():
    page = main_text.parse("<div>x" * 3000)
    assert len(page.containers) == 3001 and page.text(page.best()).count("x") > 0
    assert sum(len(b) for b in page.blocks) == 9000


def test_lines_that_one_document_repeats_with_other_fields_stay(spark):
    own = "\n".join(f"Game {i} was won by the team of {name}" for i, name in enumerate(("Anna", "Bert", "Carl", "Dora")))
    rows = [(1, own), (2, "Something else entirely."), *((3 + i, f"Round {i} was lost by the team of {n}") for i, n in enumerate("ABCD"))]
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == own and not any(got[i] for i in range(3, 7))
