"""The corpus operators against brute force and exact round trips, on small odd tables."""

import hashlib
import time
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from costclock.llm import decontamination, html_text, language_id, line_dedup, near_duplicates, packing, quality, resharding, token_files, toxicity
from costclock.llm.frames import Scratch
from costclock.llm.tokens import tokenizer_file

PROSE = "the quick brown fox jumps over the lazy dog while seven wizards boil strange purple soup near an old stone bridge"


def ids_of(name, text, end):
    found = Tokenizer.from_file(tokenizer_file(name)).encode(text or "", add_special_tokens=False).ids
    return np.array([*found, end], dtype="<u4")


def test_languages(spark, odd_docs):
    texts = {"en": "where the old ships rest the wind speaks", "de": "der alte wald schweigt und die nacht ist kühl", "fr": "la forêt était calme et les étoiles brillaient"}
    rows = [(i, " ".join(np.random.default_rng(i).permutation(t.split())), lang) for i in range(60) for lang, t in texts.items()]
    model = language_id.fit_languages(spark.createDataFrame(rows[:120], "doc_id long, text string, lang string"))
    got = language_id.identify_languages(spark.createDataFrame(rows[120:], "doc_id long, text string, lang string"), model)
    assert got.where("lang = lang_pred and score between 0.5 and 1").count() == 60
    odd = language_id.identify_languages(odd_docs, model).collect()
    assert all((r.lang_pred == "und") == (not any(map(str.isalpha, r.text or ""))) for r in odd)
    # neighbours in a batch don't matter, and numbers are no letters
    short = [*texts.values(), "ja", "½ ²", "a", None, "où"]
    alone = [[x[0] for x in model.predict(pa.array([t], pa.string()))] for t in short]
    assert [list(x) for x in zip(*model.predict(pa.array(short)))] == alone and alone[4][0] == "und"
    nothing = language_id.identify_languages(odd_docs, language_id.fit_languages(odd_docs.limit(0)))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}
    for n in (2, 4, 9, 40):
        code = language_id.codewords(n)
        assert min((a != b).sum() for a, b in combinations(code, 2)) >= code.shape[1] // 2


def test_flow_moves_the_fewest_units():
    cost = np.array([[0, 1, 3], [1, 0, 2], [4, 1, 0]])
    flow = resharding.minimum_cost_flow([3, 1, 1], [1, 2, 2], cost)
    seats = [0, 1, 1, 2, 2]
    best = min(sum(cost[i][j] for i, j in zip([0, 0, 0, 1, 2], p)) for p in permutations(seats))
    assert (flow * cost).sum() == best and flow.sum(axis=1).tolist() == [3, 1, 1]


def test_reshard(spark, odd_docs):
    docs = odd_docs.where("length(text) < 1000 or text is null").withColumn("old", F.lit(1))
    for table in (docs, docs.limit(0)):
        plan = resharding.reshard(table, "old", 3)
        got = resharding.rewrite_shards(plan, f"{Scratch(spark, 'test').path}/files").collect()
        assert Counter(r.doc_id for r in got) == Counter(r.doc_id for r in table.collect())
        slots = defaultdict(list)
        for r in got:
            slots[r.shard].append(r.slot)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_toxicity_learns_sentences_from_document_labels(spark, odd_docs):
    # made-up insults
    clean = [f"{w} sings. The {w} sleeps! All {w}" for w in PROSE.split() * 10]
    rows = [(i, f"{text} {i}." + (" What a blorgface you are." if i % 4 == 0 else ""), int(i % 4 == 0)) for i, text in enumerate(clean)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.where("doc_id < 150"))
    got = toxicity.score_toxicity(docs.where("doc_id >= 150"), model).collect()
    assert all((r.score >= 0.3) == bool(r.toxic) for r in got)
    assert {s for r in got for s in r.offending_sentences} == {"What a blorgface you are."}
    assert toxicity.score_toxicity(odd_docs, model).where("score between 0 and 0.3").count() == odd_docs.count()
    assert toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.limit(0)).score(pa.array([None, "x"]))[0].tolist() == [0, 0]


def test_labels_of_one_kind_reject_nothing(spark, odd_docs):
    model = toxicity.fit_toxicity(odd_docs, spark.createDataFrame([(1, 1), (3, 1)], "doc_id long, toxic int"))
    assert toxicity.reject_toxic(odd_docs, model, 0.4).count() == odd_docs.count()


@pytest.mark.parametrize("window", [16, 2048])
def test_packing_keeps_every_token(odd_docs, window):
    name, docs = "word_bpe_49k.json", odd_docs.where("doc_id <> 7")
    pieces = defaultdict(list)
    sequences = defaultdict(list)
    for r in packing.pack_documents(docs, tokenizer_file(name), window=window).collect():
        pieces[r.doc_id].append((r.start, bytes(r.token_ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    for r in docs.collect():
        assert b"".join(x for _, x in sorted(pieces[r.doc_id])) == ids_of(name, r.text, 1).tobytes()
    for parts in sequences.values():
        assert [o for o, _ in sorted(parts)] == np.cumsum([0, *(n for _, n in sorted(parts))])[:-1].tolist()
        assert sum(n for _, n in parts) <= window
    assert packing.pack_documents(docs.limit(0), tokenizer_file(name)).count() == 0


def test_packing_cuts_no_sentence_that_fits(spark, odd_docs):
    name, random = "word_bpe_49k.json", np.random.default_rng(4)
    text = lambda: " ".join(" ".join(random.choice(PROSE.split(), random.integers(30, 50))) + "." for _ in range(9))
    docs = spark.createDataFrame([(i, text()) for i in range(60)], "doc_id long, text string").coalesce(1)
    last = defaultdict(dict)
    for r in packing.pack_documents(docs, tokenizer_file(name), window=128).orderBy("sequence_id", "offset").collect():
        last[r.sequence_id >> 32][r.sequence_id] = int(np.frombuffer(r.token_ids, "<u4")[-1])
    ends = {1, Tokenizer.from_file(tokenizer_file(name)).encode("word.", add_special_tokens=False).ids[-1]}
    # the rest of a task's stream is cut into powers of two
    assert all(set(list(found.values())[:-8]) <= ends for found in last.values()) and max(map(len, last.values())) > 8


def test_cuts_are_the_cheapest():
    random = np.random.default_rng(5)
    for _ in range(30):
        places, costs = np.cumsum(random.integers(1, 6, 9)), random.integers(0, 4, 9)
        cuts = packing.choose_cuts(places, costs, 10)
        price = lambda chosen: sum(10 - (b - a) + costs[list(places).index(b)] for a, b in zip((0, *chosen), chosen))
        ways = [w for n in range(10) for w in combinations(places.tolist(), n) if all(b - a <= 10 for a, b in zip((0, *w), w)) and places[-1] - (w[-1] if w else 0) < 10]
        assert price(cuts.tolist()) == min(map(price, ways))


def test_near_duplicates_match_brute_force(spark, odd_docs):
    random, words = np.random.default_rng(3), PROSE.split()
    texts = []
    for group in range(12):
        base = random.choice(words, 60).tolist()
        for _ in range(8):
            texts.append(" ".join(str(random.integers(1000)) if random.random() < 0.05 else w for w in base))
    docs = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string").union(odd_docs.select("doc_id", "text"))
    rows = {r.doc_id: r.text for r in docs.where("doc_id is not null").collect()}

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 2]) for i in range(len(w) - 1)} or ({tuple(w)} if w else set())

    sets, component = {k: shingles(t) for k, t in rows.items()}, {k: k for k in rows}
    for _ in range(6):
        for a, b in combinations(sorted(sets), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    got = near_duplicates.near_duplicates(docs, shingle_words=2).collect()
    assert len(got) == docs.count()
    for r in got:
        assert (r.component_id, r.n_shingles) == ((component[r.doc_id], len(sets[r.doc_id])) if r.doc_id is not None else (None, 1))
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_signatures_estimate_similarity():
    random, wrong = np.random.default_rng(1), []
    for _ in range(60):
        pool = random.integers(0, 2**63, 150, dtype=np.uint64)
        both = near_duplicates.super_min_hash(np.concatenate([np.sort(pool[:100]), np.sort(pool[50:])]), np.array([0, 100, 200]))
        wrong.append((both[0] == both[1]).mean() - 1 / 3)
    assert abs(np.mean(wrong)) < 0.02 and np.std(wrong) < 0.05


def test_html_layout():
    page = """<title>no</title><p>One<p>Two <b>bold</b><br>line<ul><li>a<li>b</ul><div style="display: none">hidden</div>
    <table><tr><td>x<td>yy<tr><td>long cell<td>z</table><ol><li>first</ol><script>var a = "<p>";</script>&amp; end"""
    assert html_text.page_text(page) == "One\n\nTwo bold\nline\n\n- a\n- b\n\nx          yy\nlong cell  z\n\n1. first\n\n& end"
    assert html_text.page_text(None) is None and html_text.page_text("") == "" and html_text.page_text("<div>" * 5000 + "deep") == "deep"


def test_html_head_without_end():
    assert html_text.page_text("<head><title>T</title><p>Hello") == "Hello"
    assert html_text.page_text("<html><head><meta charset=utf-8>\n<style>p {}</style> Hello <b>you</b></head> there") == "Hello you there"
    assert html_text.page_text("<head><noscript><img src=x>no</noscript><title>T</title></head><body>Hello") == "Hello"


def test_html_table_rows_keep_all_content():
    assert html_text.page_text("<table><tr><form><td>a</td><td>b</td></form></tr><tr><td>c<td>d</table>end") == "a  b\nc  d\n\nend"
    assert html_text.page_text("<div>see <table><tr>text <a href=x>link</a><td>a<td>b</tr></table></div>") == "see text link\n\na  b"
    assert html_text.page_text("<table><tbody><tr><div><td>a<td><table><tr><td>in</table><tr><td>b</table>") == "a  in\nb"
    assert html_text.page_text("<table><tr><td>a<tr><table><tr><td>b</table>") == "a\n\nb"


def test_html_attributes_as_browsers_read_them():
    assert html_text.page_text("Don't <a title=it's href=x>link</a> and isn't") == "Don't link and isn't"
    assert html_text.page_text("<a title='a > b' x = \"c\">d</a> 1 < 2 <!-- > -->e</ >f<br/>g") == "d 1 < 2 ef\ng"
    assert html_text.page_text("kept <a href='never closed>text") == "kept"


def test_html_unfinished_tags_take_little_time():
    begin = time.perf_counter()
    for broken in ("<a ", "<a x='", "<a b=", "</", "<!", "<a =\" "):
        html_text.page_text("text " + broken * (1_000_000 // len(broken)))
    assert time.perf_counter() - begin < 20


def test_html_cells_over_several_columns_and_rows():
    page = "<table><tr><th colspan=2>both<th>last<tr><td>a<td>bbbb<td>c<tr><td rowspan=2>down<td>x<td>y<tr><td>z<td colspan=0>w</table>"
    assert html_text.page_text(page) == "both        last\na     bbbb  c\ndown  x     y\n      z     w"


def test_html_hidden_is_an_attribute_not_a_word():
    for shown in ('title="The hidden cost of rent"', 'style="overflow: hidden !important"', "data-x='a hidden b' class=hidden", 'alt="style=\'display:none\'"'):
        assert html_text.page_text(f"<a {shown}>text</a>") == "text"
    for gone in ("hidden", 'class="a" HIDDEN=""', "style='color: red; display : none !important'", "style=visibility:hidden"):
        assert html_text.page_text(f"<a {gone}>text</a>") == ""


def test_line_dedup_matches_brute_force(spark, odd_docs):
    common = "This line of at least forty characters is in many documents"
    rows = [(i, f"own {i} line with more than forty characters in it\n  {common.upper() if i % 2 else common} \nend") for i in range(20, 29)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").union(odd_docs.select("doc_id", "text"))
    got = {r.doc_id: r for r in line_dedup.dedup_lines(docs).where("doc_id between 20 and 28").collect()}
    assert [got[i].n_dropped for i in range(20, 29)] == [1] * 8 + [0]
    assert all(got[i].text.count("\n") == (2 if i == 28 else 1) and got[i].n_lines == 3 for i in got)
    untouched = line_dedup.dedup_lines(odd_docs)
    assert Counter(r.text for r in untouched.collect()) == Counter(r.text for r in odd_docs.collect())
    assert line_dedup.dedup_lines(odd_docs.limit(0)).count() == 0


def test_token_files_round_trip(spark, odd_docs):
    name, scratch, docs = "byte_bpe_50k.json", Scratch(spark, "test"), odd_docs.where("doc_id <> 7")
    written = scratch.write(token_files.write_token_files(docs, f"{scratch.path}/files", tokenizer_file(name), length=64), "written")
    got, at = {r.doc_id: r for r in token_files.read_documents(written).collect()}, 0
    for r in sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id)):
        ids = ids_of(name, r.text, 0)
        assert (got[r.doc_id].start, got[r.doc_id].n_tokens, bytes(got[r.doc_id].token_ids)) == (at, len(ids), ids.tobytes())
        at += len(ids)
    row = written.orderBy(F.desc("part")).first()
    file = token_files.TokenFile(row.path)
    ids, mask = file.sequence((row.n_tokens - 1) // 64)
    assert len(ids) == len(mask) == 64 and mask.sum() == (row.n_tokens - 1) % 64 + 1


def test_reordered_benchmark_passages_are_found(spark, odd_docs):
    w = PROSE.split()
    benchmark = spark.createDataFrame([(1, PROSE), (2, None), (3, "short")], "item_id long, text string")
    texts = [" ".join(w[10:] + ["and"] + w[:10]), "Before. " + PROSE.upper() + " After.", " ".join(w[:7]), " ".join(reversed(w))]
    docs = spark.createDataFrame(list(enumerate(texts, 50)), "doc_id long, text string").union(odd_docs.select("doc_id", "text"))
    got = {(r.doc_id, r.item_id): r for r in decontamination.find_contamination(docs, benchmark).collect()}
    assert set(got) == {(50, 1), (51, 1)} and got[50, 1].n_tiles == 2 and got[51, 1].coverage == 1
    assert decontamination.find_contamination(docs, benchmark.limit(0)).count() == 0
    assert decontamination.tile([(0, 0), (1, 1), (9, 1)], 2) == [(0, 0, 3)]


def test_quality_counts(spark, odd_docs):
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(90, "a b c d e f g h # x | a b c d e f g h i"), (91, PROSE)], "doc_id long, text string"))
    got = {r.doc_id: r for r in quality.quality_verdicts(docs, docs.where("doc_id = 91"), buckets=256).collect()}
    assert (got[90].n_words, got[90].n_repeat_words, got[90].n_symbols, got[90].base_failed) == (20, 16, 2, True)
    assert (got[91].n_words, got[91].kept, got[4].n_words, got[4].kept) == (21, True, 0, False)
    assert (got[9].n_dup_lines, got[8].word_chars) == (8, 70_000)
    assert quality.quality_verdicts(docs.limit(0), docs, buckets=256).count() == 0


def test_clean_documents_outside_the_trusted_ones_are_kept(spark):
    random, vocabulary = np.random.default_rng(2), [f"word{i}" for i in range(400)]
    docs = spark.createDataFrame([(i, " ".join(random.choice(vocabulary, 60))) for i in range(80)], "doc_id long, text string")
    got = quality.quality_verdicts(docs, docs.where("doc_id < 60"), buckets=1 << 12)
    assert got.where("kept").count() == 80


def test_columns_named_like_those_of_steps_in_between(spark):
    names = ["gone", "found", "before", "from_shard", "kept", "component_id", "key", "own", "item"]
    docs = spark.createDataFrame([(i, PROSE, 0, *names) for i in (1, 2)], ["doc_id", "text", "old", *names])
    assert [r.gone for r in near_duplicates.drop_near_duplicates(docs).collect()] == ["gone"]
    benchmark = spark.createDataFrame([(1, PROSE)], "item_id long, text string")
    assert decontamination.drop_contaminated(docs, benchmark).count() == 0
    plan = resharding.reshard(docs, "old", 2)
    assert sorted(r.before for r in resharding.rewrite_shards(plan, f"{Scratch(spark, 'test').path}/files").collect()) == ["before"] * 2
