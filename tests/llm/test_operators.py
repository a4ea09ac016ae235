"""Text operators against brute force, exact round trips and the tokenizer libraries.

All texts are made up for the tests; personal data and keys in them are invented.
"""

from __future__ import annotations

import base64
import collections
import hashlib
import math
import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from memberlake.llm import byte_pairs, components, fingerprints, html_text, language_model, near_duplicates, packing, pseudonyms, quality, token_counts
from tests.conftest import data_dir

ODD = [None, "", "   ", "\n\n", "a", "Ünï  cödé　wide space 日本 👍\r\n", "x" * 30_000, "<|endoftext|></s> it's ", "same text twice", "same text twice"]
SCHEMA = "doc_id long, text string, n_tokens string, kept string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(800)]
    sentence = lambda: " ".join(rng.choice(words) for _ in range(rng.randint(4, 20))).capitalize() + "."
    made = [" ".join(sentence() for _ in range(rng.randint(2, 30))) for _ in range(120)]
    near = []
    for text in made[:30]:  # one word in sixty differs
        parts = text.split()
        near.append(" ".join("other" if i % 60 == 30 else w for i, w in enumerate(parts)))
    return ODD + made + near + made[:10]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With columns whose names clash with results."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _sets(texts, size):
    out = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        out.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    return out


def test_near_duplicates_match_brute_force(docs, texts, none):
    sets, parent = _sets(texts, 3), list(range(len(texts)))
    for _ in range(3):  # links lead to the smallest id
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    parent[i] = parent[j] = min(parent[i], parent[j])
    rows = near_duplicates.near_duplicates(docs, words=3, percent=85).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows} == {
        (i, len(s), parent[i], parent[i] == i) for i, s in enumerate(sets)
    }
    assert near_duplicates.near_duplicates(none).count() == 0


def test_packing_places_every_token_once(docs, texts, none):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]
    rows = packing.pack_documents(docs).collect()
    for r in rows:
        own = ids[r.doc_id][r.start : r.start + r.length]
        assert zlib.crc32(b"".join(i.to_bytes(4, "little") for i in own)) == r.ids_crc32
    assert sum(r.length for r in rows) == sum(map(len, ids))
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert ends.get(r.sequence_id, 0) == r.offset
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048 and len(ends) <= -(-sum(map(len, ids)) // 2048) + 1
    assert packing.pack_documents(none).count() == 0


def test_fillings_are_as_good_as_trying_all():
    rng = random.Random(1)
    for _ in range(50):
        sizes = [rng.randint(3, 40) for _ in range(8)]
        counts = {x: sizes.count(x) for x in sizes}
        sums = {0}
        for x in sizes:
            sums |= {s + x for s in sums if s + x <= 60}
        assert sum(packing.best_filling(60, sorted(counts, reverse=True), counts)) == max(sums)


def test_plans_need_as_few_sequences_as_possible():
    """Against all ways to fill sequences one after the other."""

    def fewest(sizes: list[int], capacity: int) -> int:
        best = {0: (1, 0)}  # pieces placed: sequences, tokens in the last one
        for placed in range(1 << len(sizes)):
            for i, size in enumerate(sizes):
                if not placed >> i & 1:
                    n, used = best[placed]
                    after = (n, used + size) if used + size <= capacity else (n + 1, size)
                    best[placed | 1 << i] = min(best.get(placed | 1 << i, after), after)
        return best[(1 << len(sizes)) - 1][0]

    rng = random.Random(3)
    cases = [([4, 6, 7, 7, 7, 8, 9, 10], 20)]
    cases += [([rng.randint(low, 14) for _ in range(10)], rng.randint(20, 30)) for low in (1, 4, 6) for _ in range(40)]
    for sizes, capacity in cases:
        histogram = dict(packing.Counter(sizes))
        for found in (packing.plan(histogram, capacity), packing.best_fit(histogram, capacity)):
            assert sorted(x for filling, times in found for x in filling * times) == sorted(sizes)
            assert all(sum(filling) <= capacity for filling, _ in found)
        needed = fewest(sizes, capacity)
        assert sum(times for _, times in packing.plan(histogram, capacity)) == needed, (sizes, capacity)
        assert -(-sum(sizes) // capacity) <= packing.fewest_sequences(histogram, capacity) <= needed
    many = packing.plan({x: 1000 * n for x, n in packing.Counter(cases[0][0]).items()}, 20)
    assert sum(times for _, times in many) <= 3000
    assert packing.plan({}) == []


def test_token_counts_match_the_library(docs, texts, none):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL))
    counted = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs).collect()}
    assert counted == {i: len(model.encode(t or "")) for i, t in enumerate(texts)}
    assert token_counts.count_tokens(none).count() == 0


def test_byte_pairs_match_the_library_and_decode(docs, texts, none):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS)
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    sha = lambda x: hashlib.sha256(x).hexdigest()
    for r in byte_pairs.encoded_digests(docs).collect():
        ids = library.encode_ordinary(texts[r.doc_id] or "")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), sha(b"".join(i.to_bytes(4, "little") for i in ids)))
        assert r.decoded_sha256 == sha((texts[r.doc_id] or "").encode())
    assert byte_pairs.encoded_digests(none).count() == 0


def test_fingerprints_estimate_containment(spark, docs, none):
    pairs = docs.where("length(text) > 1500 and length(text) < 20000").withColumn("half", F.expr("left(text, length(text) div 2)"))
    both = fingerprints.add_fingerprint(fingerprints.add_fingerprint(pairs, "text", "a"), "half", "b")
    found = both.select(fingerprints.likeness("a", "b").alias("x"), fingerprints.likeness("a", "a").alias("same")).collect()
    assert all(r.same == 1 for r in found) and sum(r.x for r in found) / len(found) > 0.9
    assert fingerprints.add_fingerprint(none, "text", "a").count() == 0


def test_merged_fingerprints_stand_for_both_texts(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    long, short = words("a", 4000), words("b", 24)
    rows = [(long, short, words("a", 1000)), (short, long, words("a", 1000)), (long, "", words("a", 1000)), ("", short, short)]
    table = spark.createDataFrame(rows, "x string, y string, part string")
    for name in ("x", "y", "part"):
        table = fingerprints.add_fingerprint(table, name, f"own_{name}")
    table = table.withColumn("both", fingerprints.merged("own_x", "own_y"))
    assert all(r[0] > 0.95 for r in table.select(fingerprints.likeness("both", "own_part")).collect())


def test_quality_statistics_and_held_out_accuracy(spark, docs, texts, none):
    junk = lambda t: " ".join(w + "***" for w in (t or "").split())
    rows = [(2 * i + k, junk(t) if k else t, 1 - k) for i, t in enumerate(texts[10:130]) for k in (0, 1)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(labelled.where("doc_id < 160"))
    judged = quality.assess(labelled.where("doc_id >= 160"), model, carry=["doc_id"]).where("not base_failed").collect()
    assert sum(r.kept == (r.doc_id % 2 == 0) for r in judged) >= 0.95 * len(judged)
    text = "one two three four five six\none two three four five six\n\n# é"
    row = quality.assess(spark.createDataFrame([(1, text)], "doc_id long, text string"), None, carry=["doc_id"]).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (14, 46, 1, 1, 12)
    assert quality.train(none.withColumn("quality", F.lit(1))) is None
    assert quality.assess(docs, None, carry=docs.columns).count() == len(texts)


def test_pseudonyms_link_equal_values_and_can_be_reversed(spark):
    text = "Card 4111 1111 1111 1111, jo@mail.example, 10.1.2.3, 2001-02-28, +1 (201) 555-0123; order 4111111111111112."
    docs = spark.createDataFrame([(1, text), (2, text + " more"), (3, None), (4, "")], "doc_id long, text string")
    changed = pseudonyms.pseudonymise(docs, key="k")
    rows = {r.doc_id: r for r in changed.collect()}
    assert rows[1].n_replaced == 5 and rows[2].text == rows[1].text + " more" and rows[3].text is None and rows[4].text == ""
    for value in ("4111 1111 1111 1111", "jo@", "10.1.2.3", "2001-02-28", "555-0123"):
        assert value not in rows[1].text
    assert "order 4111111111111112." in rows[1].text  # no valid card number
    assert pseudonyms.pseudonymise(changed, key="k", reverse=True).where("doc_id = 1").first().text == text


def test_pseudonyms_find_values_next_to_other_numbers_and_words():
    """All numbers are published examples or made up for the test."""
    values = ["4111 1111 1111 1111", "ES9121000418450200051332", "AT61 1904 3002 3457 3201", "201-555-0123", "378282246310005"]
    around = [("", " 12/26"), ("26 ", ""), ("", " in all"), ("", " 123"), ("on 3 ", " from me"), ("AB12 ", " 10.1.2.3"), ("", " 01/02/2001")]
    for key in "abcdefgh":
        permute = pseudonyms.Permutation(key)
        for value in values:
            for before, after in around:
                text = f"{before}{value}{after}"
                changed, n = pseudonyms.replace(text, permute)
                assert n and value not in changed, text
                assert pseudonyms.replace(changed, permute, reverse=True)[0] == text
    assert pseudonyms.replace("1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16", permute)[1] == 0


def test_permutations_are_one_to_one():
    permute = pseudonyms.Permutation("k")
    for size in (1, 2, 3, 10, 97, 1000):
        assert sorted(permute.apply(i, size, "x") for i in range(size)) == list(range(size))


def test_language_model_beats_the_baseline_on_held_out_documents(spark):
    """On some 20 MB of stored documents; with 2 MB the trie is still behind the word counts, and the
    fixture's words are drawn one by one, which is the baseline's own model."""
    rows = language_model.document_scores(spark, data_dir("sf0.1")).where("held_out").collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_language_model_is_a_distribution(docs, texts, none):
    levels = language_model.learn(docs)
    for context in (b"\n" * 6, b"\n\n\n\nab", b"a. b c", b"zzzzzz"):
        grams = [int.from_bytes(bytes([b]) + context[::-1], "big") for b in range(256)]
        total = (10 ** language_model.code_length(language_model.np.array(grams, "u8"), levels)).sum()
        assert 0.99 < total <= 1 + 1e-9
    assert language_model.score(docs, none).count() == len(texts)
    assert language_model.score(none, none).count() == 0


def _partial_matching(times, text, order=language_model.ORDER, discount=language_model.DISCOUNT):
    """The log10 probability of ``text`` after training on the texts in ``times``, each as often as given."""
    seen = collections.defaultdict(collections.Counter)
    positions = lambda x: [(x[i - order : i], x[i : i + 1]) for i in range(order, len(x))]
    plain = lambda x: b"\n" * order + b" ".join(x.lower().encode().split()) + b"\n"
    for known, n in times.items():
        for context, byte in positions(plain(known)):
            for length in range(order + 1):
                seen[context[order - length :]][byte] += n
    total = 0.0
    for context, byte in positions(plain(text)):
        out = set()
        for length in range(order, -1, -1):
            left = {b: n for b, n in seen.get(context[order - length :], {}).items() if b not in out}
            if byte in left:
                total += math.log10((left[byte] - discount) / sum(left.values()))
                break
            if left:
                total += math.log10(discount * len(left) / sum(left.values()))
            out |= set(left)
        else:
            total -= math.log10(256)
    return total


def test_language_model_knows_rare_sequences_of_a_large_corpus(spark):
    """A few sentences among 80 MB of others; a text's score is that of the model written out plainly."""
    common = "The quick brown fox jumps over the lazy dog. " * 40
    times = {common: 45_000, "Zebras graze quietly at dusk": 6, "A zebra grazed": 1, "": 2}
    training = spark.createDataFrame(list(times.items()), "text string, n int").select("text", F.explode(F.sequence(F.lit(1), "n"))).repartition(8)
    asked = [*times, "zebras grazed at the lazy dusk", "Qqq \0\0\0\0\0\0\0\0 日本", "the quick brown zebra"]
    scores = language_model.score(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), training)
    found = {r.doc_id: r.score for r in scores.collect()}
    assert [found[i] for i in range(len(asked))] == pytest.approx([_partial_matching(times, x) for x in asked], rel=1e-9)


def test_page_text_leaves_page_furniture_out():
    page = """<html><body><header><h1>Site</h1></header><nav><a href=1>Home</a></nav><main><div class="cookie-notice">We use</div>
    <article><header><h1>Title</h1></header><p>Body <b>bo</b>ld &amp; more<p>next<script>x="</p>"</script></article>
    <section class="comments"><p>Nice post, and a very long comment about it all, longer than the text.</p></section></main><footer>End</footer>"""
    assert html_text.main_text(page) == "Title Body bold & more next"
    assert [html_text.main_text(x) for x in (None, "", "<p>", "plain")] == ["", "", "", "plain"]


_BODY = " ".join(["Some words of a longer text that somebody wrote."] * 4)


def test_page_text_survives_names_and_forms_around_it():
    parts = f"<h1>Title</h1><p>{_BODY}</p><h2 id='related-work'>Related work</h2><p>{_BODY}</p>"
    text = f"Title {_BODY} Related work {_BODY}"
    menu = "<div class='menu'><a href=1>Home</a> <a href=2>News</a></div><div class='ad'>Buy now.</div>"
    for start, end in [("<div class='layout has-sidebar'>", "</div>"), ("<form id='f'><button>Go</button>", "</form>"), ("<div id='no-comments'><article>", "</article></div>")]:
        assert html_text.main_text(f"<html><body>{menu}{start}{parts}{end}</body></html>") == text
        assert html_text.main_text(f"<html><body>{start}{menu}{parts}{end}</body></html>") == text


def test_page_text_without_the_end_of_the_head():
    for start in ("<head><title>x</title><body>", "<head><meta charset=utf-8><title>x</title>", "<head><noscript><link href=x><body>"):
        assert html_text.main_text(f"<html>{start}<p>{_BODY}") == _BODY
    assert html_text.main_text(f"<head><title>x</title>{_BODY}") == _BODY


def test_quality_features_are_vectors_without_row_wise_functions(spark):
    """Training reads stored vectors: shares of word and of character n-grams sum up to one each."""
    made = spark.createDataFrame([("one two three", 1.0, 2), ("", 0.0, 0)], "text string, quality double, part int")
    vectors = quality.feature_vectors(made)
    plan = vectors._jdf.queryExecution().toString()
    assert "Python" not in plan and "InArrow" not in plan
    full, empty = vectors.orderBy(F.desc("quality")).collect()
    assert (full.part, full.features.size, round(float(full.features.values.sum()), 9)) == (2, 2 * quality.BUCKETS, 2.0)
    assert (empty.quality, len(empty.features.indices)) == (0.0, 0)


def test_quality_features_are_dealt_among_tasks(spark):
    """The vectors are far larger than the texts, so no task may make or read those of all texts."""
    made = spark.range(480).coalesce(1).selectExpr("concat('text ', id) as text", "double(id % 2) as quality", "int(id % 5) as part")
    files = quality.feature_vectors(made).groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in files) == 480 and max(r["count"] for r in files) <= 60


def test_quality_sends_a_carried_text_once(spark):
    rows = [("a b", 1, "x"), (None, 2, "y"), ("", 3, None)]
    judged = quality.assess(spark.createDataFrame(rows, "text string, doc_id long, lang string"), None, carry=["doc_id", "text", "lang"])
    assert sorted((r.doc_id, r.text, r.lang, r.n_words) for r in judged.collect()) == [(1, "a b", "x", 2), (2, None, "y", 0), (3, "", None, 0)]
    assert judged._jdf.queryExecution().analyzed().children().head().output().size() == 3


def test_page_text_has_all_sibling_articles():
    one, two = ("".join(f"<p>{name} {i} {_BODY}</p>" for i in range(6)) for name in ("First", "Second"))
    text = html_text.main_text(f"<body><nav><a href=1>Home</a></nav><main><article>{one}</article><article>{two}</article></main>")
    assert text.count("First") == text.count("Second") == 6 and "Home" not in text


def test_groups_of_a_band_carry_further_columns(spark):
    """The smallest id and its own row are in the group, each with a document that holds it."""
    rows = [(5, 50, [1, 2]), (5, 40, [1, 2]), (7, 70, [2, 3]), (9, 90, [4])]
    bands = spark.createDataFrame(rows, "id long, doc long, bands array<long>")
    for few in (True, False):
        assert {tuple(r) for r in components.band_groups(bands, few).select("first", "id", "doc").collect()} == {(5, 5, 40), (5, 7, 70)}
