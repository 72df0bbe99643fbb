"""Corpus operators against brute force, on small texts made up for these tests."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerwatch.llm import decontamination, language_id, pieces, quality, sharding, simhash, surrogates, toxicity
from ledgerwatch.llm.byte_repeats import remove_shared_strings
from ledgerwatch.llm.suffix_array import suffix_array
from ledgerwatch.llm.word_repeats import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, size string, score string"


def made_up_texts(seed=1, rows=120):
    """Random words with copies, shared passages, repeated lines, nulls, empty and long texts."""
    draw = random.Random(seed)
    vocabulary = [f"{a}{b}" for a in ("ba", "Ko", "ñu", "ße", "x") for b in ("li", "mo", "te.", "#", "9")]
    passage = " ".join(draw.choices(vocabulary, k=40))
    texts = [None, "", " ", "\n\n", "one", "two words", "x " * 3000]
    while len(texts) < rows:
        text = " ".join(draw.choices(vocabulary, k=draw.choice([3, 25, 80, 200])))
        texts.append(draw.choice([text, text, f"{text}\n{passage} {text[:30]}", texts[-1], f"{text}\nsame line\nsame line"]))
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, text, "en", "a column named like a result", None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame):
    return {row["doc_id"]: row for row in frame.collect()}


def test_text_statistics(documents, texts):
    found = by_id(quality.text_statistics(documents))
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        repeated = {k + s for k, w in enumerate(windows) if windows.count(w) > 1 for s in range(3)} if len(words) < 500 else set(range(len(words)))
        seen, lines = set(), 0
        for line in (text or "").split("\n"):
            if WORD.search(line):
                lines += line in seen
                seen.add(line)
        assert tuple(found[i])[1:] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                       lines, len(repeated))


def test_rules_find_a_planted_threshold():
    draw = np.random.default_rng(0)
    values = {"words": draw.uniform(0, 100, 900), "word_length": draw.uniform(0, 9, 900)}
    poor = (values["words"] > 70) & (values["word_length"] <= 4)
    rules = quality.learn_rules(values, poor)
    caught = np.any([quality._covers(rule, values, 900) for rule in rules], axis=0)
    assert (caught == poor).mean() > 0.97


def test_quality_without_labels_keeps_all_but_the_base(spark, documents):
    judged = quality.judge_quality(documents, spark.createDataFrame([], "doc_id long, quality int"))
    assert judged.where("kept = base_failed").count() == 0


@pytest.mark.parametrize("window, shortest", [(20, 10), (33, 4)])
def test_repeated_passages(documents, texts, window, shortest):
    found, seen = by_id(remove_repeated_passages(documents, window, shortest)), set()
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for k in range(len(words) - window + 1):
            passage = tuple(words[k:k + window])
            if passage in seen:
                gone[k:k + window] = [True] * window
            seen.add(passage)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        assert (found[i]["n_words"], found[i]["n_removed"], found[i]["kept_text"]) == (len(words), sum(gone), kept)


def test_no_repeated_passage(spark):
    texts = [" ".join(f"w{n * 100 + k}" for k in range(60)) for n in range(4)]
    found = by_id(remove_repeated_passages(spark.createDataFrame(list(enumerate(texts + texts[:1])), "doc_id long, text string")))
    assert [found[n]["kept_text"] for n in range(5)] == [*texts, ""]


def test_shared_strings(documents, texts):
    found, seen = by_id(remove_shared_strings(documents)), set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        own = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = bytearray(len(data))
        for k, window in enumerate(own):
            if window in seen:
                gone[k:k + 50] = b"\1" * 50
        seen.update(own)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert (found[i]["n_removed"], found[i]["n_spans"]) == (sum(gone), len(re.findall(b"\1+", bytes(gone))))
        assert found[i]["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_suffix_array():
    draw = np.random.default_rng(1)
    for _ in range(100):
        text = np.append(draw.integers(1, draw.integers(2, 6), draw.integers(1, 60)), 0)
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def test_simhash_components(documents, texts):
    found = by_id(simhash.near_duplicates(documents))

    def fingerprint(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(text) for text in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(g for q, g in zip(prints, group) if (p ^ q).bit_count() <= 2) for p in prints]
    for i, expected in enumerate(prints):
        assert found[i]["fingerprint"] % (1 << 64) == expected
        assert found[i]["component_id"] == group[i]


def test_contamination_finds_whole_items_only(spark):
    draw = random.Random(4)
    words = [a + b for a in "bcdfg" for b in ("at", "en", "il", "os", "ur", "aré")]
    item = [" ".join(draw.choices(words, k=14)) + "? " + " ".join(draw.choices(words, k=6)) for _ in range(30)]
    clean = [" ".join(draw.choices(words, k=300)) for _ in range(20)]
    leaked = [f"{text} {item[i].upper()} {text}" for i, text in enumerate(clean)]
    halved = [f"{text} {item[i].split('?')[0]}" for i, text in enumerate(clean)]
    rows = list(enumerate([*clean, *leaked, *halved, None, ""]))
    found = decontamination.find_contamination(spark.createDataFrame(rows, "doc_id long, text string"),
                                               spark.createDataFrame([*enumerate(item), (None, None), (99, "")],
                                                                     "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(20 + i, i) for i in range(20)}


def test_contamination_finds_an_item_with_an_edited_answer(spark):
    draw = random.Random(8)
    words = [a + b for a in "bcdfg" for b in ("at", "en", "il", "os", "ur", "aré")]
    question, answer = " ".join(draw.choices(words, k=40)), draw.choices(words, k=5)
    edited = f"{question}? {' '.join([*answer[:2], 'changed', *answer[3:]])}"
    found = decontamination.find_contamination(spark.createDataFrame([(1, edited), (2, question[:90])], "doc_id long, text string"),
                                               spark.createDataFrame([(7, f"{question}? {' '.join(answer)}")], "item_id long, text string"))
    assert [(r["doc_id"], r["item_id"]) for r in found.collect()] == [(1, 7)]


def test_contamination_finds_short_items_and_scripts_without_spaces(spark):
    # Made-up items.
    items = [(1, "Who reigns? Nobody."), (2, "長い川の名前は何ですか。信濃川です。"), (3, "天空是什么颜色"), (4, "?!"), (5, "天空")]
    texts = [(1, "They asked who reigns, nobody knew"), (2, "nobody asked who reigns"), (3, "問題：長い川の名前は何ですか。信濃川です。次"),
             (4, "他问天空是什么颜色，我说蓝色"), (5, "空天"), (6, None), (7, "")]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    for wanted, expected in ((items, {(1, 1), (3, 2), (4, 3), (4, 5)}), (items[:1], {(1, 1)})):
        found = decontamination.find_contamination(documents, spark.createDataFrame(wanted, "item_id long, text string"))
        assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected


def test_scores_do_not_depend_on_blocks_of_items(spark):
    draw = random.Random(12)
    words = [a + b for a in "bcdfg" for b in ("at", "en", "il", "os", "ur", "aré")]
    items = [draw.choices(words, k=draw.choice([9, 20, 31])) for _ in range(40)]
    texts = []
    for i, item in enumerate(items):
        edited = [*item]
        edited[draw.randrange(len(item))] = "changed"
        texts.append((i, " ".join([*draw.choices(words, k=50), *edited])))
    found = [decontamination.find_contamination(
        spark.createDataFrame(texts, "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string"),
        items_at_once=most).collect() for most in (1000, 7)]
    assert len(found[0]) >= 15
    assert {(r["doc_id"], r["item_id"]): r["score"] for r in found[0]} == {
        (r["doc_id"], r["item_id"]): pytest.approx(r["score"]) for r in found[1]}


def test_languages_do_not_depend_on_partitions(spark):
    draw = random.Random(3)
    opening = "shared opening of every text " * 60
    rows = [(i, opening + " ".join(draw.choices(["the", "and"] if i % 2 else ["der", "und"], k=600)), "en" if i % 2 else "de") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = [by_id(language_id.identify_languages(docs.repartition(n), ["doc_id", "text"])) for n in (3, 7)]
    assert {i: row["score"] for i, row in found[0].items()} == {i: row["score"] for i, row in found[1].items()}
    assert np.mean([found[0][i]["lang_pred"] == lang for i, _, lang in rows]) > 0.95


def test_rules_in_spark_equal_the_rules_in_numpy(documents):
    rows = quality.text_statistics(documents).select("*", *(F.expr(rate).alias(name) for name, rate in quality.RATES.items()))
    values = {name: rows.toPandas().sort_values("doc_id")[name].to_numpy(float) for name in quality.RATES}
    first, second = [column for column in values.values() if len(np.unique(column)) > 5][:2]
    poor = (first > np.median(first)) | (second < np.quantile(second, 0.2))
    rules = quality.learn_rules(values, poor, min_covered=2)
    expected = np.zeros(len(poor), int)
    for number in range(len(rules), 0, -1):
        expected[np.logical_and.reduce([condition.holds(values) for condition in rules[number - 1]])] = number
    found = rows.withColumn("rule", quality.rule_number(rules)).toPandas().sort_values("doc_id")
    assert found["rule"].tolist() == expected.tolist() and len(set(expected)) > 2


def test_numbers_count_by_their_check_digits(spark):
    # Made-up or publicly documented example numbers; none belongs to anybody.
    kept = ["at 1700000000000 sharp", "id 4111111111111112", "host 999.999.1.2", "version 1.2.3.4", "v1.2.3.4 of it", "at 12:30:45",
            "GB00 WEST 1234 5698 7654 32", "My name is not known"]
    found = {"card 4111111111111111": "4111111111111111", "card 5555 5555 5555 4444": "5555 5555 5555 4444", "from 10.0.0.77 on": "10.0.0.77",
             "IBAN GB82 WEST 1234 5698 7654 32": "GB82 WEST 1234 5698 7654 32", "IBAN DE89370400440532013000.": "DE89370400440532013000",
             "SSN 123-45-6789": "123-45-6789", "host 2001:db8::ff00:42:8329 up": "2001:db8::ff00:42:8329",
             "My name is John Miller.": "Miller", "Ich heiße Anna Schmidt, ja": "Anna"}
    rows = list(enumerate([*kept, *found]))
    changed = by_id(surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key"))
    assert [changed[i]["text"] for i in range(len(kept))] == kept and not any(changed[i]["n_entities"] for i in range(len(kept)))
    for (i, text), entity in zip(rows[len(kept):], found.values()):
        assert entity not in changed[i]["text"] and len(changed[i]["text"]) == len(text) or "10.0" in text, changed[i]["text"]

    def luhn(digits):
        return sum(int(d) if n % 2 == 0 else sum(divmod(2 * int(d), 10)) for n, d in enumerate(reversed(digits))) % 10 == 0

    new = [changed[len(kept) + i]["text"] for i in range(5)]
    assert all(luhn(re.sub(r"\D", "", text)) for text in new[:2])
    for account in (new[3][5:], new[4][5:-1]):
        plain = account.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1 and plain[:2] in ("GB", "DE")


def test_wand_returns_all_items_above_the_threshold():
    draw = random.Random(2)
    words = [chr(97 + i) * 3 for i in range(12)]
    index = decontamination.ItemIndex([(i, " ".join(draw.choices(words, k=8)), "") for i in range(80)])
    for _ in range(50):
        terms = np.array(sorted(draw.sample(range(len(index.hashes)), 6)))
        scores = np.zeros(80)
        for term in terms:
            scores[index.items[term]] += index.weights[term]
        assert sorted(n for n, _ in index.search(terms, 0.55)) == np.flatnonzero(scores >= 0.55).tolist()


def test_surrogates_keep_format_and_coreference(spark):
    # Made-up personal data.
    rows = [(1, "write to jo.12@mail.test or +1 (555) 123-4567, card 4111111111111111"), (2, "jo.12@mail.test at 10.1.2.3"),
            (3, "Mrs. Anna Smith met Herr Braun"), (4, None), (5, "nothing here")]
    found = by_id(surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key"))
    first, second = found[1]["text"].split(), found[2]["text"].split()
    assert first[2] == second[0] != "jo.12@mail.test"
    assert re.fullmatch(r"write to \w\w\.\d\d@\w+\.example or \+1 \(\d{3}\) \d{3}-\d{4}, card \d{16}", found[1]["text"])
    assert re.fullmatch(r"Mrs\. [A-Z]\w{2}\w? [A-Z]\w+h met Herr [A-Z]\w+n", found[3]["text"]) and "Smith" not in found[3]["text"]
    assert (found[4]["text"], found[5]["text"], found[5]["n_entities"]) == (None, "nothing here", 0)


def test_phone_and_card_numbers_of_every_format(spark):
    # Made-up numbers.
    numbers = ["(555) 123-4567", "555-123-4567", "555.123.4567", "555 123 4567", "5551234567", "1-555-123-4567", "+1 (555) 123-4567",
               "+15551234567", "+44 20 7946 0958", "+44 (0)20 7946 0958", "+33 6 12 34 56 78", "+33.6.12.34.56.78", "+49 30 12345678",
               "+49 (30) 1234567", "+34 612 345 678", "+45 12 34 56 78", "+86 138 1234 5678", "06 12 34 56 78", "020 7946 0958",
               "030/12345678", "(020) 7946 0958", "(11) 91234-5678", "8 (495) 123-45-67", "03-1234-5678", "612 345 678",
               "138 1234 5678", "3782 822463 10005", "3782-822463-10005", "4111 1111 1111 1111"]
    others = ["on 01.02.2003 10:15", "2024-01-15 10:00", "2010-2015", "978-0-306-40615-7", "0.0512345678", "1,234,567,890", "1700000000"]
    rows = [*enumerate(f"call {n} 10.20.30.40 or {n}, now" for n in numbers), *enumerate(others, 100)]
    found = by_id(surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key"))
    for i, number in enumerate(numbers):
        shape = re.sub(r"\d", r"\\d", re.escape(number))
        new = re.fullmatch(rf"call ({shape}) \d+\.\d+\.\d+\.\d+ or (.*), now", found[i]["text"])
        assert new and new[1] == new[2] != number and found[i]["n_entities"] == 3, (number, found[i])
    assert [found[i]["text"] for i in range(100, 100 + len(others))] == others


def test_names_stay_together_in_a_document(spark):
    # Made-up people.
    rows = [(1, "Smith wrote. Mrs. Anna Smith came, Mrs. Smith sat, Anna Smith-Jones and Smith's dog left. Smithers stayed."),
            (2, "Dr. J. R. O'Neil, Frau von Braun and Mr. John Ronald Tolkien: Neil, Braun, Tolkien, Ronald"),
            (3, "A smith named Smith, without a title")]
    found = by_id(surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key"))
    new = re.fullmatch(r"(\w+) wrote\. Mrs\. (\w+) (\w+) came, Mrs\. (\w+) sat, (\w+) (\w+)-Jones and (\w+)'s dog left\. Smithers stayed\.",
                       found[1]["text"])
    assert new and len({new[i] for i in (1, 3, 4, 6, 7)}) == 1 and new[1] != "Smith" and new[2] == new[5] != "Anna"
    new = re.fullmatch(r"Dr\. J\. R\. O'(\w+), Frau von (\w+) and Mr\. (\w+) (\w+) (\w+): (\w+), (\w+), (\w+), (\w+)", found[2]["text"])
    assert new and (new[1], new[2], new[5], new[4]) == new.groups()[5:]
    assert not set(new.groups()) & {"Neil", "Braun", "John", "Ronald", "Tolkien"}
    assert found[3]["text"] == rows[2][1]


def test_short_names_stay_distinct(spark):
    # Made-up names; too short for as many distinct surrogates of the same length.
    names = [f"Mr. {a}{b}" for a in "ABCDE" for b in "aeiou"]
    found = surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(names)), "doc_id long, text string"), "key")
    new = {r["text"] for r in found.collect()}
    assert len(new) == len(names) and not new & set(names)


@pytest.fixture(scope="module")
def piece_model():
    letters = ["▁", *"abcdefgh", "ab", "▁ab", "abc", "cde", "▁def", "efgh", "gh"]
    costs = np.random.default_rng(3).uniform(1, 9, len(letters))
    return pieces.PieceModel([*letters, *(f"<{b}>" for b in range(256))], [*(-costs), *[0.0] * 256],
                             list(range(len(letters), len(letters) + 256)))


def test_streaming_search_finds_the_cheapest_pieces(piece_model):
    draw = random.Random(5)
    for length in (1, 5, 30, 400):
        text = "".join(draw.choices(" abcdefghñ", k=length))
        best = [0.0] + [float("inf")] * length
        for end in range(1, length + 1):
            for start in range(max(0, end - 5), end):
                found = piece_model.costs.get(text[start:end])
                cost = found[1] if found else piece_model.byte_cost if end - start == 1 else float("inf")
                best[end] = min(best[end], best[start] + cost)
        ids = list(piece_model.stream(iter([text])))
        cost = {number: value for number, value in piece_model.costs.values()}
        spent = sum(cost.get(i, piece_model.byte_cost / 2) for i in ids)  # ñ has two bytes
        assert spent == pytest.approx(best[length])


def test_pieces_restore_every_text(documents, texts, piece_model):
    encoded = pieces.encode_documents(documents, piece_model)
    restored = by_id(pieces.decode_documents(encoded, piece_model))
    assert [restored[i]["text"] for i in range(len(texts))] == texts


def test_shards_are_even_and_slots_gapless(documents, texts):
    placed = sharding.assign_shards(documents, 4).toPandas()
    assert "lang" in placed and len(placed) == len(texts)
    assert (placed["size"] == [len((texts[i] or "").encode()) + 16 for i in placed["doc_id"]]).all()
    for _, shard in placed.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    sizes = placed.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 2 * placed["size"].max()


def test_language_network_on_held_out_text(spark):
    draw = random.Random(6)
    syllables = {"one": ["the", "ing", "and"], "two": ["sch", "ung", "ein"]}
    rows = [(i, "".join(draw.choices([*syllables[lang], " "], k=60)), lang) for i in range(300) for lang in [draw.choice(["one", "two"])]]
    rows += [(900, None, "one"), (901, "12 34", None), (902, "", "two")]
    found = by_id(language_id.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"),
                                                 keep=["doc_id", "text"]))
    assert np.mean([found[i]["lang_pred"] == lang for i, _, lang in rows[:300]]) > 0.95
    assert {found[i]["lang_pred"] for i in (900, 901, 902)} == {"und"}


def test_toxicity_on_held_out_text(spark):
    draw = random.Random(7)
    rows = [(i, " ".join([*draw.choices("abcdefghijkl", k=20), *(["Nasty!"] if i % 4 == 0 else [])])) for i in range(1000)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, toxic int")
    found = toxicity.rate_toxicity(spark.createDataFrame([*rows, (5000, None)], "doc_id long, text string"), labels).toPandas()
    held = found[found["held_out"] & (found["doc_id"] < 5000)]
    assert (held["predicted"] == (held["doc_id"] % 4 == 0)).mean() > 0.98


def test_pieces_of_several_words():
    several = pieces.PieceModel(["a", "b", "▁", "a▁b", *(f"<{b}>" for b in range(256))], [-3.0, -3.0, -3.0, -1.0, *[0.0] * 256],
                                list(range(4, 260)))
    assert several.encode("a b") == [2, 3] and several.decode([2, 3]) == "a b" and several.encode("") == []


def test_empty_tables(spark, empty, piece_model):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (quality.judge_quality(empty, labels), toxicity.rate_toxicity(empty, labels),
                   language_id.identify_languages(empty, ["doc_id", "text"]), simhash.near_duplicates(empty),
                   decontamination.find_contamination(empty, items), surrogates.replace_personal_data(empty, "key"),
                   remove_repeated_passages(empty), remove_shared_strings(empty), sharding.assign_shards(empty, 4),
                   pieces.encode_documents(empty, piece_model)):
        assert result.count() == 0
