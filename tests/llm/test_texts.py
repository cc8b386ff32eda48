"""Text operators against plain re-statements of what they compute.

All names, addresses, numbers and keys here are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ratingforge.llm import identifiers, language_id, near_text, packing, piece_codec, secret_ledger, sharding, token_counts
from ratingforge.llm.tables import tokenizer_file

ODD = [None, "", " ", "  two  spaces ", "a", "\n x \t y", "don't  we'll", "é  　b ▁ x", "🙂 <|endoftext|> <s> z", "1234 " * 40, "word " * 3000]


def _docs(spark, texts, **more):
    rows = [(i, t, *[v[i] for v in more.values()]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string" + "".join(f", {k} string" for k in more))


@pytest.fixture(scope="module")
def corpus(spark):
    """The given documents and the odd ones, with a column that clashes with the operators' own."""
    given = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")).select("doc_id", "text")
    docs = given.union(_docs(spark, ODD).withColumn("doc_id", F.col("doc_id") + 1000)).withColumn("id", F.lit("x")).withColumn("length", F.lit(0))
    return docs.cache(), {r.doc_id: r.text for r in docs.collect()}


def test_shards_are_contiguous_and_even(spark, corpus):
    docs, texts = corpus
    rows = sorted(sharding.balanced_shards(docs, 7).collect(), key=lambda r: r.doc_id)
    assert [r.size for r in rows] == [len((texts[r.doc_id] or "").encode()) + 16 for r in rows]
    assert [r.text_crc32 for r in rows] == [zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows]
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    total, most = sum(r.size for r in rows), max(r.size for r in rows)
    for shard in range(7):
        mine = [r for r in rows if r.shard == shard]
        assert [r.slot for r in mine] == list(range(len(mine)))
        assert abs(sum(r.size for r in mine) - total / 7) <= most
    assert sharding.balanced_shards(docs.limit(0), 7).count() == 0
    assert sharding.balanced_shards(docs.withColumn("doc_id", F.lit(None).cast("long")), 7).count() == len(texts)


ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def _secrets(text):
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(kind, a, b) for a, _, kind, b in sorted(found)]


def test_secret_ledger_scans_each_text_once(spark, scratch_dir):
    texts = ["é PassWord = 'abcdefghijkl' 🙂 token=short token=secret: aaaaaaaaaaaaaaaa", "AKIA" + "B" * 14 + " " + "0a" * 8 + " x " + "0a" * 9,
             None, "", "api_key:0123456789abcdef0123", "api_key:0123456789abcdef0123"]
    docs, path = _docs(spark, texts), f"{scratch_dir}/ledger"
    read = lambda d: {r.doc_id: [(f.rule.split("@")[0], f.start, f.end) for f in r.findings] for r in secret_ledger.find_secrets(d, path).collect()}
    want = {i: _secrets(t or "") for i, t in enumerate(texts)}
    assert read(docs.limit(2)) == {i: want[i] for i in (0, 1)}
    assert read(docs) == want and read(docs) == want
    ledger = spark.read.parquet(path)
    assert ledger.count() == ledger.select("blob").distinct().count() == len({t or "" for t in texts})
    changed = [*secret_ledger.RULES[:2], secret_ledger.Rule("hex", "[0-9a-f]{20,}", 0, 20)]
    found = {r.doc_id: len(r.findings) for r in secret_ledger.find_secrets(docs, path, changed).collect()}
    assert found[1] == 1 and found[4] == 2


def test_only_new_texts_are_moved_to_the_ledger(spark):
    texts = spark.createDataFrame([(b"a", "old"), (b"b", "new"), (b"b", "new"), (b"c", "half")], "blob binary, text string")
    known = spark.createDataFrame([(b"a", ["x"], []), (b"a", ["y"], []), (b"c", ["x"], [])], secret_ledger.LEDGER)
    due = secret_ledger.due_texts(texts, known, ["x", "y"])
    assert sorted((bytes(r.blob), r.text, r.seen) for r in due.collect()) == [(b"b", "new", None), (b"c", "half", ["x"])]
    plan = due._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi" in plan and "rightHint=(strategy=broadcast)" in plan
    assert secret_ledger.due_texts(texts, None, ["x"]).count() == 3


def test_token_counts_and_codec_equal_the_library(spark, corpus):
    from sentencepiece import SentencePieceProcessor

    docs, texts = corpus
    file = tokenizer_file("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=file)
    want = {i: model.encode(t or "") for i, t in texts.items()}
    for r in token_counts.count_tokens(docs, file, limit=500).collect():
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((texts[r.doc_id] or "").encode()), len(want[r.doc_id]), len(want[r.doc_id]) > 500)
    for r in piece_codec.encode_pieces(docs, file).collect():
        assert r.parity and r.ids == want[r.doc_id]
        assert r.text == model.decode(want[r.doc_id]), texts[r.doc_id]


def test_parity_covers_whole_texts():
    codec = piece_codec.PieceCodec(tokenizer_file("piece_bpe_32k.model"), 1)
    library = codec.theirs

    class JoinsWords:
        """Differs from the library only where two words meet."""

        def encode(self, texts, num_threads):
            return [ids[:-1] if t == "new york" else ids for t, ids in zip(texts, library.encode(texts, num_threads=num_threads))]

    codec.theirs = JoinsWords()
    texts = ["new", "york", "new york", None, "york new"]
    ids, starts = codec.words.ids(pa.array(texts))
    assert codec.parity(texts, ids, starts) == [True, True, False, True, True]


def test_packing_keeps_every_token_once(spark, corpus):
    from tokenizers import Tokenizer

    docs, texts = corpus
    file = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    ids = {i: library.encode(t or "", add_special_tokens=False).ids + [0] for i, t in texts.items()}
    rows = packing.pack_documents(docs, file, 256).collect()
    bins, pieces = {}, {}
    for r in rows:
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert zlib.crc32(b"".join(x.to_bytes(4, "little") for x in part)) == r.ids_crc32
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
    for found in bins.values():
        found.sort()
        assert [a for a, _ in found] == [sum(n for _, n in found[:i]) for i in range(len(found))] and sum(n for _, n in found) <= 256
    for i, found in pieces.items():
        assert sum(n for *_, n in found) == len(ids[i]) and all(n == 256 for p, _, n in found if p)
    assert len(bins) <= 1.02 * sum(map(len, ids.values())) / 256 + 1
    assert packing.pack_documents(docs.limit(0), file).count() == 0


@pytest.mark.parametrize("run", [" ", "\n", "a", "\u00a0", "!"])
def test_long_runs_have_the_ids_of_the_library(run):
    from tokenizers import Tokenizer

    file, texts = tokenizer_file("byte_bpe_50k.json"), [f"x {run * 1_000_000}y", run * 3000, f"a b{run * 999} c"]
    ids, ends = packing.byte_tokenizer(file).ids(pa.array(texts))
    library = Tokenizer.from_file(file)
    assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_packed_pieces_carry_their_ids(spark, corpus):
    docs, texts = corpus
    rows = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), 256, with_ids=True).collect()
    assert {r.doc_id for r in rows} == set(texts)
    assert all(len(r.ids) == r.length and zlib.crc32(b"".join(x.to_bytes(4, "little") for x in r.ids)) == r.ids_crc32 for r in rows)


def test_bins_equal_best_fit_piece_by_piece():
    lengths = sorted([(i * 37) % 97 + 3 for i in range(500)] + [50] * 40, reverse=True)
    room = []
    for n in lengths:
        fits = [x for x in room if x >= n]
        if fits:
            room[room.index(min(fits))] -= n
        else:
            room.append(100 - n)
    plan = packing.plan_bins({n: lengths.count(n) for n in lengths}, 100)
    used = {}
    for length, first, last, start, per, _ in plan:
        for i in range(last - first + 1):
            used[start + i // per] = used.get(start + i // per, 0) + length
    assert sorted(100 - x for x in used.values()) == sorted(room)


@pytest.mark.parametrize("text, want", [
    ("mail jo.x@mail.example.com.", [("email", 5, 26, True)]), ("jo (at) mail (dot) example (dot) com", [("email", 0, 36, False)]),
    ("jo at mail dot example dot com", [("email", 0, 30, False)]), ("look at example.com, at noon dot", []), ("jo＠ex．com", [("email", 0, 9, False)]),
    ("ip 10.0.0.255 and 10.0.0.256", [("ip", 3, 13, True)]), ("4111 1111 1111 1111 and 4111 1111 1111 1112", [("card", 0, 19, True)]),
    ("+1 (555) 010-2030", [("phone", 0, 17, True)]), ("plus one five five five zero one zero", []),
    ("+1 (555) 010-2030 one more. Un", [("phone", 0, 17, True)]), ("+1 (555) 010-2030. Un x", [("phone", 0, 17, True)]),
    ("plus one five five five zero one zero two zero", [("phone", 0, 46, False)]), ("", []), ("a" * 50_000 + "1" * 50_000, [])])
def test_identifiers_map_back_to_the_source(text, want):
    assert identifiers.identifiers(text) == want
    assert bool(want) <= len(list(identifiers.promising(pa.array([text, None]))))


def _plain(text):
    """Spans by the patterns as they are written, with the tests of each kind."""
    def luhn(number):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(number))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15))
    return [(kind, *m.span()) for kind, pattern, test in rules for m in re.finditer(pattern, text) if test(m)]


def test_plain_identifiers_equal_the_patterns():
    pick = random.Random(3)
    parts = ["4111 1111 1111 1111", "10.0.0.1", "+1 (555)", "jo", "@", "ex.com", ".", "-", "+", " ", "1", "25", "300", "é", "(", ")", "%", "4", "0000"]
    for text in ("".join(pick.choices(parts, k=pick.randint(1, 14))) for _ in range(40_000)):
        assert [(k, a, b) for k, spans in identifiers.plain_identifiers(text).items() for a, b in spans] == _plain(text), text


def test_columns_of_the_document_queries(spark, scratch_dir):
    texts = ["jo@ex.com é 10.0.0.1 jo (at) mail (dot) com", None, "", "token=abcdefghijklmnop 0123456789abcdef", "10.0.0.1"]
    _docs(spark, texts).write.parquet(f"{scratch_dir}/documents.parquet")
    digest = lambda spans: hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()
    for r in identifiers.document_identifiers(spark, scratch_dir).collect():
        text = texts[r.doc_id] or ""
        assert r.base_sha256 == digest(_plain(text)) and r.spans == ",".join(f"{k}:{a}:{b}" for k, a, b, _ in identifiers.identifiers(text))
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == {0: (2, 1, 0, 0), 4: (0, 1, 0, 0)}.get(r.doc_id, (0, 0, 0, 0))
    for r in secret_ledger.document_secrets(spark, scratch_dir).collect():
        assert r.base_sha256 == digest(_secrets(texts[r.doc_id] or "")) and (r.n_assign, r.n_access, r.n_hex) == ((1, 0, 1) if r.doc_id == 3 else (0, 0, 0))


def test_empty_tables_give_empty_results(spark, corpus, scratch_dir):
    none = corpus[0].limit(0)
    file = tokenizer_file("piece_bpe_32k.model")
    for found in (identifiers.find_identifiers(none), secret_ledger.find_secrets(none, f"{scratch_dir}/ledger"),
                  token_counts.count_tokens(none, file), piece_codec.encode_pieces(none, file)):
        assert found.count() == 0


@pytest.mark.parametrize("text, kind", [
    ("plus 49 30 1234567", "phone"), ("+four 9 30 1234567", "phone"), ("plus 4 nine 1 five 2 three 4 five", "phone"),
    ("192.168.one.5", "ip"), ("one.two.three.four", "ip"), ("4111 1111 1111 111 one", "card"), ("fünf@ex.com", "email"),
    ("jo [\u00a0at\u00a0] ex.com", "email")])
def test_a_single_disguise_is_searched_for(text, kind):
    (_, found, disguised), = identifiers.promising(pa.array([text]))
    assert disguised and kind in [k for k, *_ in identifiers.identifiers(found, disguised)]
    assert f"<{kind.upper()}>" in identifiers.mask(found, disguised)


@pytest.mark.parametrize("text, found", [
    ("jo [at] startup [dot] dev", True), ("jo (at) firm (dot) cloud", True), ("jo\uff20firm\uff0eonline", True), ("jo@firm[.]online", True),
    ("jo \u0430t firm d\u043et online", True), ("jo at firm dot com", True), ("jo at home dot matrix", False), ("jo [at] home dot matrix", False),
    ("a @ b.transpose", False), ("3 @ 4.50", False)])
def test_only_common_words_need_a_usual_domain(text, found):
    assert identifiers.identifiers(text) == [("email", 0, len(text), False)] * found
    assert identifiers.mask(text) == ("<EMAIL>" if found else text)


def test_every_text_with_a_disguised_identifier_is_searched():
    """On texts put together at random from what identifiers and their disguises are made of."""
    parts = ["one", "Five", "fünf", "ZÉRO", "f\u0131ve", "plus", "PLUS", "at", "dot", "jo", "ex", "com", "4111", "1111", "192", "30", "7", "255",
             "+", "@", "(", ")", "[", "]", "-", "\u00a0", "\u200b", "\uff20", *" " * 12, *"." * 5]
    pick = random.Random(7)
    texts = ["".join(pick.choices(parts, k=pick.randint(3, 30))) for _ in range(30_000)]
    texts += [pick.choice(("plus ", "+", "")) + "".join(pick.choice(("one", "4", "nine", "11", "3")) + pick.choice(seps) for _ in range(n))
              for seps in (" ", ".", "-", " -", ".( )") for n in (4, 9, 14) for _ in range(300)]
    flagged = {text for _, text, disguised in identifiers.promising(pa.array(texts)) if disguised}
    hidden = {t for t in texts if any(identifiers.disguised_identifiers(t, identifiers.plain_identifiers(t)).values())}
    assert len(hidden) > 1000 and not hidden - flagged


def test_masking_leaves_other_columns(spark):
    docs = _docs(spark, ["call +1 (555) 010-2030 or jo@ex.com", "clean", None, ""], row=["a", None, "c", "d"])
    assert [tuple(r) for r in identifiers.mask_identifiers(docs).orderBy("doc_id").collect()] == [
        (0, "call <PHONE> or <EMAIL>", "a"), (1, "clean", None), (2, None, "c"), (3, "", "d")]
    assert [len(r.identifiers) for r in identifiers.find_identifiers(docs).orderBy("doc_id").collect()] == [2, 0, 0, 0]


def test_languages_of_held_out_and_mixed_texts(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = language_id.fit_languages(docs.where(~language_id.held_out()))
    found = language_id.identify_languages(docs.where(language_id.held_out() & F.col("lang").isNotNull()), model).collect()
    assert sum(r.languages[0].lang == r.lang for r in found) >= 0.97 * len(found)
    long = {r.lang: r.text for r in docs.where("length(text) > 2000 and lang in ('de', 'fr')").collect()}
    mixed = _docs(spark, [long["de"][:2000] + " " + long["fr"][:2000], None, "", "12 34 !", "\u00bd \u00b2 \u2460", "a"])
    both, *rest = [r.languages for r in language_id.identify_languages(mixed, model).orderBy("doc_id").collect()]
    assert {x.lang for x in both} == {"de", "fr"} and 0.3 < both[0].share < 0.7
    assert [len(x) for x in rest] == [0, 0, 0, 0, 1]
    assert language_id.fit_languages(docs.limit(0)).languages == []


def _groups(texts, percent=85):
    """Components by comparing all pairs."""
    sets = {}
    for i, t in texts.items():
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in texts}
    for _ in range(len(texts)):
        changed = False
        for i in sets:
            for j in sets:
                if label[j] < label[i] and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    label[i], changed = label[j], True
        if not changed:
            break
    return {i: (len(sets[i]), label[i], label[i] == i) for i in texts}


def test_near_duplicates_equal_all_pairs(spark, corpus):
    _, given = corpus
    base = [f"w{i}" for i in range(200)]
    made = [" ".join(base[:k] + ["new"] + base[k + 1:]) for k in (20, 60, 100)] + [" ".join(base), " ".join(base).upper(), "few words", "FEW\twords"]
    chain = [" ".join(base[i:i + 150]) for i in range(0, 50, 6)]  # each near the next, the ends far apart
    texts = dict(list(given.items())[:120]) | {i: t for i, t in given.items() if i >= 1000} | {2000 + i: t for i, t in enumerate(made + chain)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_text.near_duplicates(docs).collect()}
    assert found == _groups(texts)
    assert near_text.near_duplicates(docs.limit(0)).count() == 0


def test_less_similar_copies_are_found_at_80_percent(spark):
    """Pairs of 200 words with four scattered ones changed share 176 of 216 shingles, with five 171 of 221."""
    texts = {}
    for i in range(60):
        words = [f"w{i}x{k}" for k in range(200)]
        texts[2 * i] = " ".join(words)
        for k in range(4 + i % 2):
            words[20 + 35 * k] = "new"
        texts[2 * i + 1] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    want = _groups(texts, 80)
    assert sum(kept for *_, kept in want.values()) == 90
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_text.near_duplicates(docs, 80).collect()} == want
    assert near_text.near_duplicates(docs).where("not kept").count() == 0
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()} == {i for i, w in want.items() if w[2]}
    assert [near_text.least_matches(n, 85) for n in (32, 128)] == [17, 91]
