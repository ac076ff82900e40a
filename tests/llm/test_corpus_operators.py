"""The corpus operators against brute force, exact round trips and held-out accuracy, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import re
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from incidentlens.llm import chat, decontaminate, exact_dedup, language, near_duplicates, packing, pseudonyms, quality, token_counts
from incidentlens.llm.pretokens import PieceTable

SCHEMA = "doc_id long, text string, row string, key string, bucket int"  # the last three clash with names the operators use
WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def prose(seed, n, stems="ba lo mi tu ke rona sil ved ost gra".split()):
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(stems, random.integers(1, 4))) for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "r", None, 1) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    base = [prose(i, 40 + 7 * i) for i in range(12)]
    edited = base[3].split()
    edited[5] = "other"
    return [*base, None, "", " \n\t", base[2], base[2].replace(" ", "  "), " ".join(edited), "é" * 3 + ", Ünï 日本 <|endoftext|> it's 12", prose(99, 9000), "one two", "One, TWO"]


def test_contamination_equals_brute_force(spark, texts):
    items = {1: " ".join(texts[4].split()[7:19]).upper(), 2: "one two", 10: prose(500, 30), 3: None, 4: "", 5: " ".join(texts[4].split()[12:26])}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {r["doc_id"]: r for r in decontaminate.contamination(documents(spark, texts), benchmark).collect()}
    for i, text in enumerate(texts):
        own, hit, ids = words(text), set(), set()
        for item, passage in items.items():
            terms = words(passage)
            for k in range(max(1, len(terms) - 9) if terms else 0):
                window = terms[k: k + 10]
                for at in range(len(own) - len(window) + 1):
                    if own[at: at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        ids.add(str(item))
        row = found[i]
        assert (row["n_words"], row["n_hit"], row["n_items"], row["contaminated"]) == (len(own), len(hit), len(ids), bool(hit))
        assert row["items_sha256"] == hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()


def test_proximity_matches_need_every_term_nearby(spark):
    docs = documents(spark, ["a b c x d e", "a b c d e", "e d c b a q q q q q"])
    benchmark = spark.createDataFrame([(1, "a b c d e")], "item_id long, text string")
    index = decontaminate.build_index(docs)
    assert {r["key"] for r in decontaminate.search(index, benchmark).collect() if r["items"]} == {1}
    assert {r["key"] for r in decontaminate.search(index, benchmark, slop=1).collect() if r["items"]} == {0, 1}


def test_search_memory_does_not_follow_the_size_of_batches(spark):
    passage = "tu mi lo ba tu mi lo ba tu mi"
    docs = spark.range(400).selectExpr("id as doc_id", f"concat(repeat('ba lo mi tu ', 1250), if(id = 7, '{passage}', '')) as text")
    batch = decontaminate.build_index(docs).coalesce(1).toArrow().combine_chunks().to_batches()[0]
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    query = next(decontaminate.benchmark_blocks(benchmark, "text", "item_id", 10, 1000))
    tracemalloc.start()
    found = [row for part in decontaminate._marked(iter([batch]), query, 0) for row in part.to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [row["key"] for row in found if row["items"]] == [7] and len(found) == 400
    assert peak < 50e6  # two million word positions


def test_token_counts_equal_the_tokenizer(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    for row in token_counts.count_tokens(documents(spark, texts), path).collect():
        text = texts[row["doc_id"]] or ""
        assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False).ids))


def test_packing_keeps_every_token_and_fills_sequences(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(documents(spark, texts), path).collect()
    pieces, sequences = {}, defaultdict(list)
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for at in range(0, len(ids), 4096):
            part = np.array(ids[at: at + 4096], "<u4")
            pieces[i, at // 4096] = (at, len(part), zlib.crc32(part.tobytes()))
    assert {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in rows} == pieces
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for held in sequences.values():
        ends = np.cumsum([n for _, n in sorted(held)])
        assert [o for o, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 4096


def test_a_full_piece_table_remembers_common_words():
    table = PieceTable(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 100)
    encode, asked = table._encode, []
    table._encode = lambda texts: asked.extend(texts) or encode(texts)
    for i in range(60):
        text = " common words " + " ".join(f"x{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + k)}" for k in range(20))
        data = np.frombuffer(text.encode(), np.uint8)
        _, begin, count = table.look_up(data, np.array([0, len(data)]))
        found = [n for a, b in zip(begin, count, strict=True) for n in table.ids[a: a + b].tolist()]
        assert found == table.tokenizer.encode(text, add_special_tokens=False).ids
    assert asked.count(" common") == 1 and len(table.keys) < 130


@pytest.mark.parametrize("seed", range(4))
def test_plans_place_the_whole_histogram_near_the_lower_bound(seed):
    random = np.random.default_rng(seed)
    histogram = {int(n): int(c) for n, c in zip(random.integers(1, 1001, 300), random.integers(1, 400, 300), strict=True)}
    least = max(sum(n * c for n, c in histogram.items()) / 1000, sum(c for n, c in histogram.items() if n > 500))
    for made in (packing.plan(histogram, 1000), packing.plan(histogram, 1000, 64)):
        placed = defaultdict(int)
        for count, lengths in made:
            assert count > 0 and sum(lengths) <= 1000
            for n in lengths:
                placed[n] += count
        assert placed == histogram
        assert sum(c for c, _ in made) <= 1.05 * least  # the bound itself is out of reach: it ignores how pieces combine


def test_exact_duplicates_equal_brute_force(spark, texts):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    for row in exact_dedup.duplicate_groups(documents(spark, texts)).collect():
        text = re.sub(r"[\x20\x09-\x0D]+", " ", texts[row["doc_id"]] or "")
        same = groups[text]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (min(same), len(same), row["doc_id"] == min(same))
        assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_repeated_rows_leave_one_and_empty_tables_none(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "a  b"), (3, "c"), (None, "a b")], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["text"]) for r in exact_dedup.drop_duplicates(docs).collect()) == [(0, "a b"), (1, "a b"), (3, "c")]
    none = docs.limit(0)
    assert exact_dedup.duplicate_groups(none).count() == near_duplicates.near_duplicate_classes(none).count() == 0
    assert language.identify(none, language.train(none.withColumn("lang", F.lit("x")))).count() == 0


@pytest.mark.parametrize("repeated", [False, True])
def test_removal_keeps_other_columns_whatever_their_names(spark, repeated):
    names = "_key string, _sha string, text string, doc_id long, kept boolean, text_sha256 string, rows int, label long"
    rows = [("k", "s", t, i, False, "x", 7, 5) for i, t in enumerate(["a b c", "a  b c", "d e", None, ""])]
    docs = spark.createDataFrame([*rows, *rows[:1] * repeated], names)
    assert sorted(map(tuple, exact_dedup.drop_duplicates(docs).collect()), key=lambda r: r[3]) == [rows[0], rows[2], rows[3]]
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=lambda r: r[3]) == [*rows[:1] * (1 + repeated), *rows[2:]]


@pytest.mark.parametrize("step", ["exact", "near", "benchmark"])
def test_texts_that_stay_are_not_shuffled(spark, step):
    texts = [prose(i, 30) for i in range(300)]
    rows = [(i, text, "r", None, 1) for i, text in enumerate([*texts, texts[7], texts[8]])]
    docs = spark.createDataFrame(rows[::-1], SCHEMA)
    benchmark = spark.createDataFrame([(1, texts[7]), (2, texts[8])], "item_id long, text string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        left = {"exact": exact_dedup.drop_duplicates, "near": near_duplicates.drop_near_duplicates,
                "benchmark": lambda docs: decontaminate.drop_contaminated(docs, benchmark)}[step](docs)
        ids = [r["doc_id"] for r in left.collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert ids == [i for i in range(299, -1, -1) if step != "benchmark" or i not in (7, 8)]  # in their old order


@pytest.mark.parametrize("n", [0, 1, 2, 5000])
def test_golomb_codes_round_trip(n):
    values = np.unique(np.random.default_rng(n).integers(0, 2**64 - 1, n, dtype=np.uint64))
    assert (exact_dedup.golomb_decode(exact_dedup.golomb_encode(values)) == values).all()


def test_near_duplicate_classes_equal_brute_force(spark, texts):
    family = prose(700, 120).split()
    copies = []
    for i in range(30):  # near copies of one text, some of them too far from the first to link directly
        own = list(family)
        for at in np.random.default_rng(i).integers(0, 120, i % 4):
            own[at] = f"edit{i}"
        copies.append(" ".join(own))
    texts = [*texts, *copies]
    sets = [{tuple(w[k: k + 5]) for k in range(max(1, len(w) - 4))} if (w := words(t)) else set() for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                    label[i] = label[j] = min(label[i], label[j])
    rows = near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["class_id"] for r in rows} == dict(enumerate(label))
    assert all(r["kept"] == (r["doc_id"] == r["class_id"]) for r in rows)
    others = {frozenset(s) for s in sets if s}
    assert {r["doc_id"]: r["n_links"] for r in rows} == {i: sum(a != b and len(a & b) >= 0.8 * len(a | b) for b in others) for i, a in enumerate(sets)}


@pytest.mark.parametrize("part", [{"PART_SETS": 9}, {}])
def test_classes_of_a_bucket_are_joined_by_few_links(spark, monkeypatch, part):
    for name, value in part.items():
        monkeypatch.setattr(near_duplicates, name, value)
    random = np.random.default_rng(6)
    sets = [np.unique(np.append(random.integers(0, 1 << 20, 4 + i % 5), np.arange(20) + 100 * (i % 7))).astype(np.int32) for i in range(90)]
    label = [0 if i % 7 == 0 else i for i in range(90)]  # every seventh is in the leader's class already
    schema = "bucket long, vertex long, label long, inside boolean, grams array<int>, size int"
    rows = spark.createDataFrame([(1, i, label[i], label[i] == 0, s.tolist(), len(s)) for i, s in enumerate(sets)], schema)
    links = near_duplicates.joining_links(rows.drop("grams", "size"), rows.select("vertex", "grams", "size"), 0.6).collect()

    def joined(pairs):
        found = list(label)
        for a, b in pairs:
            found = [min(found[a], found[b]) if x in (found[a], found[b]) else x for x in found]
        return found

    similar = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
               if (label[i] or label[j]) and len(np.intersect1d(a, b)) >= 0.6 * len(np.union1d(a, b))]
    assert joined(links) == joined(similar) != label
    if not part:  # one task: as few links as can join the classes
        assert len(links) == len(set(label)) - len(set(joined(similar)))


@pytest.mark.parametrize("part", [{"PART_SETS": 9}, {"PART_GRAMS": 700}, {}])
def test_links_of_a_large_class_equal_brute_force(spark, monkeypatch, part):
    for name, value in part.items():
        monkeypatch.setattr(near_duplicates, name, value)
    random = np.random.default_rng(5)
    sets = [np.setdiff1d(np.arange(60), random.integers(0, 60, i % 9)).astype(np.int32) for i in range(300)]
    rows = spark.createDataFrame([(i, i % 3 == 0, s.tolist(), len(s)) for i, s in enumerate(sets)], "vertex long, label boolean, grams array<int>, size int")
    found = near_duplicates.link_counts(rows.select("vertex", F.col("label").cast("long")), rows.select("vertex", "grams", "size"), 0.9).collect()
    assert {r["vertex"]: r["count"] for r in found} == {
        i: sum(i != j and (i % 3 == 0) == (j % 3 == 0) and len(np.intersect1d(a, b)) >= 0.9 * len(np.union1d(a, b)) for j, b in enumerate(sets))
        for i, a in enumerate(sets)}


def test_languages_of_held_out_texts(spark):
    stems = {"x": "ba lo mi tu ke".split(), "y": "sch ung ver ich tz".split()}
    rows = [(f"{prose(i, 60, stems[name])}.", name, i) for name in stems for i in range(60)]
    docs = spark.createDataFrame([*rows, (None, "x", 0), ("12 !", None, 0), ("", "y", 0)], "text string, lang string, score int")
    model = language.train(docs.filter("score < 40"))
    found = language.identify(docs, model)
    assert found.columns == ["text", "lang", "lang_pred", "score"]
    for r in found.collect():
        assert r["lang_pred"] == (r["lang"] if r["text"] and r["text"] != "12 !" else language.UNKNOWN) and 0 <= r["score"] <= 1


def test_grades_order_held_out_texts(spark):
    # "vile" and "###" are made up marks of bad texts.
    rows = [(i, prose(i, 80) + (" vile vile" if i % 3 == 0 else " ### ### ###" if i % 3 == 1 else ""), i % 3) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.train(docs.filter("doc_id < 1300"), docs.filter("doc_id < 1300").select("doc_id", "grade"))
    held = quality.grade_texts(docs.filter("doc_id >= 1300"), model, 2).collect()
    assert np.mean([(r["probability"] > 0.5) == (r["doc_id"] % 3 == 2) for r in held]) > 0.9
    assert quality.grade_texts(docs, None, 2).filter("probability is null").count() == 1500


def test_chat_examples_read_back(spark):
    # Made-up turns, some of which imitate the template's marks.
    turns = [(1, 0, "system", "\\### x </turn>\n"), (1, 1, "user", "a\\b ####"), (1, 2, "assistant", "</turn></turn>"), (1, 3, "assistant", None), (1, 4, "user", "\\"),
             (2, 0, "assistant", "\\h\\l\\b#"), (3, None, None, "no role"), (3, 1, "us\ner", "")]
    found = {r["conv_id"]: r for r in chat.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    for conv in (1, 2, 3):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        loss = "".join(t for r, t in own if r == "assistant")
        assert found[conv]["n_turns"] == len(own) and found[conv]["loss_chars"] == len(loss)
        assert found[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert found[conv]["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data; the second card number has a wrong check digit and 2020-02-31 is no date.
    rows = [("card 4111 1111 1111 1111 on 2020-02-29",), ("4111111111111111, 4111111111111112, 2020-02-31",), ("+1 (017) 555-7713 10.0.0.255 x.1@a.example.com",), (None,), ("clean 12",)]
    docs = spark.createDataFrame(rows, "text string")
    new = [r["text"] for r in pseudonyms.pseudonymise(docs, "k").collect()]
    card, date = re.fullmatch(r"card (\d{4} \d{4} \d{4} \d{4}) on (\d{4}-\d\d-\d\d)", new[0]).groups()
    assert card != "4111 1111 1111 1111" and date != "2020-02-29"
    assert new[1] == f"{card.replace(' ', '')}, 4111111111111112, 2020-02-31"
    assert re.fullmatch(r"\+\d \(\d{3}\) \d{3}-\d{4} (\d{1,3}\.){3}\d{1,3} \w+@a.example.com", new[2]) and "555-7713" not in new[2]
    assert new[3] is None and new[4] == "clean 12"


@pytest.mark.parametrize("card", ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111", "3782 822463 10005", "6212 3456 7890 1234 569", "41111111 11111111"])
def test_card_numbers_beside_other_numbers(spark, card):
    # Made-up texts around card numbers that are published for tests or made up.
    around = ["{}", "{} 12/27", "{} 123", "2 {}", "2024 {}", "12 {} 12/27 123", "{} 2027-13-01", "{} {}", "{}-123", "2-{}"]
    if card == "41111111 11111111":  # groups of no known layout are found on their own and between other card numbers
        around = ["{}", "4111111111111112, {}"]
    docs = spark.createDataFrame([(i, t.replace("{}", card)) for i, t in enumerate(around)], "i int, text string")
    new = {r["i"]: r for r in pseudonyms.pseudonymise(docs, "k").collect()}
    own = new[0]["text"]
    assert own != card and re.sub(r"\d", "0", own) == re.sub(r"\d", "0", card)
    assert {i: r["text"] for i, r in new.items()} == {i: t.replace("{}", own) for i, t in enumerate(around)}
    assert all(new[i]["n_replaced"] == t.count("{}") for i, t in enumerate(around))


def test_numbers_that_are_no_cards_stay(spark):
    texts = ["4111111111111112 12/27", "4111 1111 1111 1112 123", "12 4111-1111-1111-1112"]  # made up, with wrong check digits
    new = pseudonyms.pseudonymise(spark.createDataFrame([(t,) for t in texts], "text string"), "k").collect()
    assert [(r["text"], r["n_replaced"]) for r in new] == [(t, 0) for t in texts]


def test_digits_are_permuted(spark):
    found = spark.range(1000).select(pseudonyms.permute_digits(F.lpad(F.col("id").cast("string"), 3, "0"), F.lit("k")).alias("x")).distinct()
    assert found.count() == 1000 and found.filter("length(x) != 3").isEmpty()


def test_social_security_numbers_stay_valid_and_different(spark):
    areas = [1, 2, 665, 667, 899, *range(100, 160)]
    made = [f"{a:03}-{g:02}-{s:04}" for a in areas for g in (1, 50, 99) for s in (1, 9999, 1234)]  # made up
    rows = spark.createDataFrame([(i, f"id {x}.") for i, x in enumerate(made)], "i int, text string")
    new = [r["text"] for r in pseudonyms.pseudonymise(rows, "k").collect()]
    assert len(set(new)) == len(made) and not set(new) & {f"id {x}." for x in made}
    assert all(re.fullmatch(rf"id {pseudonyms.SOCIAL}\.", x) for x in new)


def test_phone_numbers_keep_their_country_code(spark):
    texts = ["+1 (017) 555-7713", "+49 017-555-7713", "017.555.7713"]  # made up
    new = [r["text"] for r in pseudonyms.pseudonymise(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1), "k").collect()]
    assert new[0].startswith("+1 (") and new[1].startswith("+49 ") and re.fullmatch(r"\d{3}\.\d{3}\.\d{4}", new[2])
    assert len({re.sub(r"\D", "", t)[-10:] for t in new}) == 1 and "5557713" not in re.sub(r"\D", "", new[0])
