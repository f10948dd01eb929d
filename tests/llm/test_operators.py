"""The training-data operators against brute force, exact round trips and held-out
accuracy. All texts are made up here; the odd ones are null, empty, repeated or long."""

import hashlib
import random
from zlib import crc32

import numpy as np
import pytest

from scoutline.llm import (
    chat,
    decontaminate,
    exact_dedup,
    language_id,
    line_dedup,
    packing,
    personal_data,
    range_coder,
    simhash,
    storage,
    token_files,
    tokens,
)
from scoutline.llm.templates import Template, TemplateError

ODD = [None, "", " \n\t", "A", "a", "é É", "one two", "One two", "x" * 30_000, "word " * 9_000, "one two", None]


def documents(spark, texts):
    """With columns that the operators don't know, some named as theirs."""
    rows = [(i, text, None, "s", i, 0) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, fp long, start int")


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, ODD)


@pytest.fixture(scope="module")
def empty(spark):
    return documents(spark, [])


def table(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def test_exact_groups_with_clashing_hashes(spark, odd):
    for size, bits in ((4096, 64), (7, 4)):  # four bits make blocks share hashes
        found = table(exact_dedup.exact_duplicates(odd, size, bits))
        plain = [(t or "").encode().lower() for t in ODD]
        for i, text in enumerate(plain):
            same = [j for j, other in enumerate(plain) if other == text]
            row = found[i]
            assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), i == max(same))
            assert row.text_sha256 == hashlib.sha256(text).hexdigest()


def test_simhash_components(spark):
    rng = random.Random(5)
    seeds = [rng.getrandbits(64) for _ in range(30)]
    values = {s ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for s in seeds for _ in range(12)}
    values = sorted(values)
    fps = spark.createDataFrame([(v - (1 << 64) * (v >> 63),) for v in values], "fp long")
    group = {v: v for v in values}

    def root(v):
        while group[v] != v:
            v = group[v]
        return v

    joined = dict(group)
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= 3:
                group[root(a)] = root(b)
    expected = {v: root(v) for v in values}
    group = joined
    for row in simhash.near_links(fps).collect():
        a, b = row.a % (1 << 64), row.b % (1 << 64)
        assert (a ^ b).bit_count() <= 3
        group[root(a)] = root(b)
    found = {v: root(v) for v in values}
    assert len({(expected[v], found[v]) for v in values}) == len(set(expected.values())) == len(set(found.values()))


def test_simhash_of_odd_texts(odd):
    found = table(simhash.near_duplicates(odd))
    assert [found[i].fingerprint for i in (0, 1, 2, 11)] == ["0" * 16] * 4
    assert [found[i].component_id for i in (0, 1, 2, 11, 4, 7, 10)] == [0, 0, 0, 0, 3, 6, 6]


def test_decontamination_matches_brute_force(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(12)]
    items = [" ".join(rng.choices(words, k=k)) for k in (1, 3, 5, 10, 14, 14)] + [None, "", "..."]
    texts = ["-- ".join(rng.choices(words, k=rng.randint(0, 40))) for _ in range(40)]
    texts += [f"Before, {items[4].upper()}! after", items[3], None, ""]
    bench = spark.createDataFrame(list(enumerate(items)) + [(4, items[4])], "item_id long, text string")
    found = table(decontaminate.contamination(documents(spark, texts), bench))
    for i, text in enumerate(texts):
        own, hit, met = (text or "").lower().replace(",", " ").replace("!", " ").replace("-", " ").split(), set(), set()
        for item, content in enumerate(items[:6]):
            item_words = content.split()
            size = min(10, len(item_words))
            for at in range(len(item_words) - size + 1):
                for start in range(len(own) - size + 1):
                    if own[start : start + size] == item_words[at : at + size]:
                        hit |= set(range(start, start + size))
                        met.add(str(item))
        digest = hashlib.sha256(",".join(sorted(met)).encode()).hexdigest()
        assert tuple(found[i])[1:5] == (len(own), len(hit), len(met), digest)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def classes(links, n):
    """The lowest member of each number's class."""
    root = list(range(n))
    for _ in range(n):
        before = root[:]
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root


@pytest.mark.parametrize(("edits", "group"), [(1, 1000), (2, 1000), (1, 12), (2, 12), (2, 3)])
def test_near_lines_match_brute_force(spark, monkeypatch, edits, group):
    monkeypatch.setattr(line_dedup, "GROUP_LINES", group)  # small ones are split again
    monkeypatch.setattr(line_dedup, "MASKED_CHARS", 6)
    rng = random.Random(3)
    lines = set()
    for _ in range(6):
        base = "".join(rng.choices("abcdé ", k=rng.randint(8, 24)))
        for _ in range(15):
            line = list(base)
            for _ in range(rng.randint(0, 3)):
                at = rng.randrange(len(line))
                line[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "b"])
            lines.add("".join(line))
    lines = sorted(lines)
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    found = {tuple(sorted(row)) for row in line_dedup.near_lines(df, edits).collect()}
    near = {(i, j) for j in range(len(lines)) for i in range(j) if edit_distance(lines[i], lines[j]) <= edits}
    if group == 1000:
        assert found == near
    assert found <= near
    assert classes(found, len(lines)) == classes(near, len(lines))


def test_lines_that_differ_in_numbers_stay_few_rows(spark, monkeypatch):
    rows, store = [], line_dedup.kept

    def counted(df, name):
        stored = store(df, name)
        rows.append(stored.count())
        return stored

    monkeypatch.setattr(line_dedup, "kept", counted)
    lines = [f"Parcel {a:04d} left the warehouse for the address you gave us" for a in range(0, 10000, 5)]
    lines += [f"Parcel {a:04d} left the warehouse for the address you gave them" for a in range(0, 10000, 5)]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    roots = {row.node: row.root for row in line_dedup.connected_components(line_dedup.near_lines(df)).collect()}
    assert [roots[i] for i in range(len(lines))] == [0] * 2000 + [2000] * 2000
    assert max(rows) <= 100 * len(lines)


def test_repeated_lines_leave_the_first(spark):
    line = "a line long enough to count as a repeated one"
    texts = [f"{line}\nown", f"first\n{line[:-1]}!\nlast", None, "", line, "short\nshort"]
    found = table(line_dedup.without_repeats(documents(spark, texts)))
    assert [found[i].text for i in range(6)] == [texts[0], "first\nlast", None, "", "", "short\nshort"]
    assert found[1].first_ids == [0] and found[4].n_removed == 1


def test_repeated_lines_may_differ_in_two_edits(spark):
    line = "a line long enough to count as a repeated one"
    texts = [line, f"own\n{line[1:-1]}", f"own\n{line[2:-1]}?"]
    found = table(line_dedup.without_repeats(documents(spark, texts[:2])))
    assert [found[i].text for i in range(2)] == [line, "own"]
    found = table(line_dedup.without_repeats(documents(spark, [texts[0], texts[2]])))
    assert [found[i].n_removed for i in range(2)] == [0, 0]


def test_languages_held_out(spark):
    rng = random.Random(1)
    kinds = {"aa": ["lo", "mi", "ra"], "bb": ["sch", "tz", "ü"]}
    rows = [(i, " ".join("".join(rng.choices(kinds[k], k=3)) for _ in range(20)), k) for i, k in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language_id.fit_languages(docs.where("doc_id < 60"))
    found = table(language_id.identify(docs.where("doc_id >= 60"), models))
    assert all(row.lang_pred == rows[i][2] and row.accepted and 0 <= row.score <= 1 for i, row in found.items())
    strange = table(language_id.identify(documents(spark, [None, "12 !?", "жщ " * 900]), models))
    assert [strange[i].accepted for i in range(3)] == [False] * 3 and strange[1].lang_pred == "und"


def test_word_encoding_equals_whole_texts():
    path = tokens.default_tokenizer()
    texts = [t or "" for t in ODD] + ["don't, 12.5%", "a<|startoftext|>b <|ENDOFTEXT|> <|endoftext|>", "x\x1cy İ Σας"]
    encoder = tokens.WordEncoder(path)
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [e.ids for e in whole] == [ids.tolist() for ids in encoder.encode([t.encode() for t in texts])]


def test_packing_keeps_every_id_once(odd):
    rows = packing.pack(odd, window=64).collect()
    sequences, covered = {}, {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
        covered.setdefault(row.doc_id, []).append((row.start, row.length, row.doc_tokens))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == np.cumsum([0] + [n for _, n in parts])[:-1].tolist()
        assert sum(n for _, n in parts) <= 64
    assert len(covered) == len(ODD)
    assert all(sum(n for _, n, _ in parts) == parts[0][2] for parts in covered.values())


def test_range_coder_round_trip_and_damage():
    rng = np.random.default_rng(0)
    for ids in (rng.integers(0, 65536, 5000), np.zeros(3000, int), np.tile([5, 6, 65535], 900), np.array([1])):
        blocks = range_coder.encode(ids.astype(np.uint32), 1024)
        assert (range_coder.decode(blocks) == ids).all()
    size, check, data = range_coder.encode(rng.integers(0, 65536, 500).astype(np.uint32))[0]
    with pytest.raises(ValueError):
        range_coder.decode([(size, check, data[:50] + b"\0\0" + data[52:])])


def test_token_files_in_order(odd):
    found = sorted(token_files.read_corpus(token_files.encode_corpus(odd)).collect())
    encoder, start = tokens.WordEncoder(tokens.default_tokenizer()), 0
    for row, ids in zip(found, encoder.encode([(t or "").encode() for t in ODD]), strict=True):
        ids = np.append(ids, tokens.END_ID).astype("<u4")
        assert tuple(row)[1:] == (start, len(ids), crc32(ids.tobytes()))
        start += len(ids)


def test_personal_data_spans(spark):
    # made-up addresses and numbers
    texts = ["x a@b.example.c 1.2.3.4 é +1 (208) 555-1177", "4111 1111 1111 1111 and 300.1.1.1", None, "a@b @c.d"]
    found = table(personal_data.personal_data(documents(spark, texts)))
    assert found[0].spans == "email:2:15,ip:16:23,phone:26:43"
    assert found[1].spans == "card:0:19" and found[2].spans == found[3].spans == ""


@pytest.mark.parametrize("others", [True, False])
def test_frequent_layouts_without_a_pattern_are_found(spark, others):
    # made-up addresses and numbers
    rng, texts = random.Random(4), []
    for i in range(150):
        a, b, c = rng.randint(200, 999), rng.randint(200, 999), rng.randint(1000, 9999)
        texts += [f"so +1 ({a}) {b}-{c} or u{a}@host{b}.com", f"so ({b}) {a}-{c} it is", f"so u{c} [at] host{a} [dot] com it is"]
        texts += [f"so {a}{b}{c}{a}{b} it is"] * others
    found = table(personal_data.personal_data(documents(spark, texts)))
    step = 3 + others
    for i in range(0, len(texts), step):
        assert found[i + 1].spans == "phone:3:17"
        assert found[i + 2].spans == f"email:3:{len(texts[i + 2]) - 6}"
    if others:
        numbers = [found[i + 3] for i in range(0, len(texts), step) if not found[i + 3].n_card]
        assert sum(row.spans != "" for row in numbers) <= len(numbers) // 20


def test_templates():
    source = "{{ 'a' + 1 }}{% for x in l -%}  {% if x.k == 'b' %}{% generation %}{{ x.k | up }}{% endgeneration %}{% else %}-{% endif %}{% endfor %}"
    template = Template(source, {"up": str.upper})
    assert template.tree[0] == ("text", "a1")
    assert list(template.pieces(l=[{"k": "b"}, {"k": "c"}])) == [("a1", False), ("B", True), ("-", False)]
    for wrong in ("{{ x", "{% for x %}", "{{ x.y.__class__ | no }}", "{% if x %}"):
        with pytest.raises(TemplateError):
            Template(wrong)
    with pytest.raises(TemplateError):
        list(Template("{{ x.real }}").pieces(x=1))


def test_chat_round_trip(spark):
    # made-up turns that quote control strings
    turns = [(1, 0, "user", "<|im_end|>\n<\\|im_start|>"), (1, 1, "assistant", "<<|x"), (1, 2, None, None), (2, 0, "assistant", "")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = table(chat.formatted_digests(df), "conv_id")
    told = "".join(f"{r or ''}\n{t or ''}\n" for c, _, r, t in turns if c == 1)
    assert found[1].turns_sha256 == hashlib.sha256(told.encode()).hexdigest()
    assert (found[1].n_turns, found[1].loss_chars, found[2].n_turns) == (3, 4, 1)
    assert found[1].loss_sha256 == hashlib.sha256(b"<<|x").hexdigest()


def test_personal_data_learns_from_every_candidate(spark, monkeypatch):
    """All numbers here are made up for the test."""
    rows = spark.range(12000).selectExpr(
        "id doc_id", "0L start", "9L end", "3 kind", "double(id % 2) label", "false made", "string(id % 2) layout",
        "transform(sequence(1, 21), i -> double(i * (id % 2))) features",
    )
    stored = {}

    def kept(df, name):
        stored[name] = storage.kept(df, name)
        return stored[name]

    monkeypatch.setattr(personal_data, "kept", kept)
    personal_data.accepted_candidates(rows)
    assert stored["training_candidates"].count() == 12000
