"""Corpus operators against brute-force versions on small tables with odd rows. All texts are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from skyglow.llm import (benchmark_spans, bpe, line_dedup, main_text, passage_dedup, quality_gam, quality_rules, secret_scan,
                         simhash, toxicity)

SCHEMA = "doc_id long, text string, row string, n_words string, kept string, score string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LINE = "A shared notice that is longer than forty characters."


def lower(text):
    return text.encode().lower().decode()


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice("alpha beta gamma delta river stone cloud paper green seven über café".split()) + str(rng.randint(0, 40))
                    for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty and long texts, exact and near copies, shared lines and passages, columns with clashing names."""
    base, passage = prose(1, 300), prose(2, 80)
    texts = [None, "", " \t\n ", "one", base, base, base + " end", base.replace("river", "River"), prose(3, 9000),
             "same " * 200, prose(4, 40) + " " + passage, passage + " " + prose(5, 70), passage,
             *[f"{prose(10 + k, 30)}\n  {LINE if k % 2 else LINE.upper()}\t\nlast" for k in range(7)], LINE + "\n" + LINE]
    return spark.createDataFrame([(k, t, "x", "y", None, "z") for k, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect()}


def test_text_statistics(docs, texts):
    for r in quality_rules.with_statistics(docs.select("doc_id", "text")).collect():
        text = texts[r["doc_id"]] or ""
        words = WORD.findall(text)
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        count = Counter(runs)
        covered = {j for i, x in enumerate(runs) if count[x] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))


def test_rules_reject_marked_texts(spark):
    rows = [(k, prose(k, 40) if k % 3 else prose(k, 40).replace(" ", "$$$ "), int(k % 3 > 0)) for k in range(120)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    rules = quality_rules.learn_from(table.select("doc_id", "text"), table.select("doc_id", "quality"))
    kept = {r["doc_id"] for r in quality_rules.judged(table, rules).where("kept").collect()}
    assert kept == {k for k, _, good in rows if good}
    assert quality_rules.keep_good(table, table.limit(0)).count() == 120  # no labels, no learned rules


def test_shared_lines_stay_in_one_document(docs, texts):
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for k, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(k)
    for r in line_dedup.without_shared_lines(docs).select("row.doc_id", "n_dropped", "kept").collect():
        text = texts[r["doc_id"]]
        kept = None if text is None else [x for x in text.split("\n") if len(key(x)) < 40 or len(holders[key(x)]) < 5
                                          or max(holders[key(x)]) == r["doc_id"]]
        assert r["kept"] == (kept if kept is None else "\n".join(kept))
        assert r["n_dropped"] == (0 if kept is None else text.count("\n") + 1 - len(kept))


def slow_fingerprint(text):
    words = WORD.findall(lower(text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("limit", [1500, 3])
def test_simhash_components(docs, texts, monkeypatch, limit):
    monkeypatch.setattr(simhash, "SHARD_LIMIT", limit)
    codes = {k: slow_fingerprint(t) for k, t in texts.items()}
    smallest = {k: k for k in codes}
    for _ in codes:
        for a in codes:
            for b in codes:
                if (codes[a] ^ codes[b]).bit_count() <= 4:
                    smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = simhash.near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["code"] & (1 << 64) - 1, r["component_id"]) for r in found} == {
        k: (codes[k], smallest[k]) for k in codes}


def test_near_duplicate_search_finds_every_pair():
    rng = random.Random(5)
    codes = list({rng.getrandbits(64) ^ 0 for _ in range(30)})
    codes = list({c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in codes for _ in range(10)})
    tree = simhash.BKTree(codes[0])
    for c in codes[1:]:
        tree.add(c)
    for c in codes:
        assert {tree.codes[k] for k in tree.near(c, 4)} == {x for x in codes if (x ^ c).bit_count() <= 4}


@pytest.mark.parametrize("max_bytes", [10_000, 150])
def test_benchmark_spans(spark, docs, texts, max_bytes):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t or ""))
    passage = split(texts[12])
    items = {"a": " ".join(passage[5:30]), "b": "ONE", "c": " ".join(passage[20:34]), "d": None, "e": "", "f": "not there at all"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    for r in benchmark_spans.with_spans(docs, benchmark, max_bytes=max_bytes).select("row.doc_id", "n_hit", "items").collect():
        words, hit, found = split(texts[r["doc_id"]]), set(), set()
        for item, text in items.items():
            parts = split(text)
            size = min(13, len(parts))
            windows = {tuple(parts[i:i + size]) for i in range(len(parts) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(item)
        assert (r["n_hit"], r["items"]) == (len(hit), sorted(found))
    clean = benchmark_spans.remove_benchmark_spans(docs, benchmark, max_bytes=max_bytes)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    assert {r["text"] for r in clean.where("doc_id in (0, 3, 4)").collect()} == {None, "", texts[4]}


def test_tokens_match_the_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = bpe.vocabulary_path()
    rng = random.Random(3)
    texts = ["", "<|endoftext|> x<|endoftext|>", " " * 50, "ab" * 500] + [
        "".join(rng.choices("abcdeiost  \n\t'AE019é漢😀!$_\u0085\x00²ß", k=60)) for _ in range(2000)]
    encoder = bpe.Encoder(bpe.Vocabulary(open(path, encoding="utf-8").read()))
    for text, got, want in zip(texts, encoder.encode_all(texts),
                               tokenizers.Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(got, np.uint32).tolist() == want.ids
        assert encoder.decode(got) == text


def test_encoding_keeps_rows_and_other_columns(docs):
    out = bpe.encoded(docs, bpe.vocabulary_path())
    assert out.count() == docs.count() and set(docs.columns) <= set(out.columns)
    assert out.where("doc_id = 0").first()["n_tokens"] == 0


@pytest.mark.parametrize("frequent", [300, 1])
def test_repeated_passages(docs, texts, monkeypatch, frequent):
    monkeypatch.setattr(passage_dedup, "FREQUENT_LEAST", frequent)
    words, first = {k: WORD.findall(t or "") for k, t in texts.items()}, {}
    for k in sorted(words):
        for i in range(len(words[k]) - 49):
            first.setdefault(tuple(words[k][i:i + 50]), k)
    for r in passage_dedup.without_repeated_passages(docs).select("row.doc_id", "n_removed", "kept").collect():
        own = words[r["doc_id"]]
        gone = {j for i in range(len(own) - 49) if first[tuple(own[i:i + 50])] < r["doc_id"] for j in range(i, i + 50)}
        assert r["n_removed"] == len(gone)
        assert r["kept"] == " ".join(w for i, w in enumerate(own) if i not in gone)


def test_secrets_follow_constants_to_their_names():
    # Made-up credentials.
    text = ('seed = "q8Zt-41xKd_77wPm"\ndb_passphrase = seed\ncolour = "q8Zt-41xKd_77wPm"\napi_key: abcdefgh1 AKIAABCDEFGHIJKL\n'
            'password = "short"\nsecret_note = "changeme-please"')
    spans = [(kind, text[a:b]) for kind, a, b in secret_scan.scan(text)]
    assert ("named", "q8Zt-41xKd_77wPm") == spans[0] and [k for k, _ in spans].count("named") == 1
    assert ("assign", "api_key: abcdefgh1") in spans and ("access", "AKIAABCDEFGHIJKL") in spans
    assert not any("short" in t for _, t in spans)


# Made-up credentials.
@pytest.mark.parametrize("text", [
    'API_TOKEN: str = "{}"', 'const apiKey: string = "{}";', 'var apiKey string = "{}"', "const apiKey string = `{}`",
    "var apiKey config.Value = '{}'", 'apiKey?: string | null = "{}"', "const API_KEY: &'static str = \"{}\";",
    'def f(user: str, api_token: Optional[Dict[str, List[str]]] = "{}"):', "DECLARE @passphrase varchar(50) = '{}'",
    'Dim passphrase As String = "{}"', 'String apiToken = "{}";', 'char passphrase[] = "{}";', 'if debug: db_passphrase = "{}"',
    'seed = "{}"\ndef f(passphrase: str=seed): pass',
    *['seed = "{}"\nif seed ' + sign + ' "": x()\ndb_passphrase = seed' for sign in ("==", "!=", "<=", ">=", "===", "!==")],
    'seed = "{}"\nif not seed: return\ndb_passphrase = seed'])
def test_secrets_in_typed_declarations_and_beside_comparisons(text):
    value = "q8Zt-41xKd_77wPm"
    full = text.replace("{}", value)
    assert [full[a:b] for a, b in secret_scan.named_secrets(full)] == [value]


# Made-up credentials.
@pytest.mark.parametrize("text", [
    'def f(password: str, path="q8Zt-41xKd_77wPm"): pass', 'password: SecretStr = field()', 'if password == "q8Zt-41xKd_77wPm": pass',
    'seed: str = "q8Zt-41xKd_77wPm"\npassword = str(given)'])
def test_types_and_other_arguments_are_no_secrets(text):
    assert secret_scan.named_secrets(text) == []


def test_secrets_joined_from_many_literals():
    # Made-up credentials.
    literals = [f'"k{k}Z"' for k in range(150)]
    text = f"seed = {' + '.join(literals)}\n" + "seed = seed + seed\n" * 100 + "db_passphrase = seed"
    assert [text[a - 1:b + 1] for a, b in secret_scan.named_secrets(text)] == literals


def test_main_text_rules():
    long = "This is the text of the page and it has many of the words that are in use. " * 3
    page = (f"<body><nav><a href=a>Home</a></nav><div class='ad'>Buy it now</div><article><h1>Title &amp; more</h1><p>{long}<p>Short.\n"
            f"<div class=comments><p>{long}</div></article><footer>About</footer>")
    assert main_text.main_text(page) == f"Title & more\n{long.strip()}\nShort."
    assert main_text.main_text(f"<p>{long}</p><p>Open.</p><p>{long}</p><ul><li><a>x</a></ul>") == "\n".join(
        [long.strip(), "Open.", long.strip()])
    assert main_text.main_text("") == ""


def test_names_inside_an_article_keep_its_text():
    parts = ["<div class='post-header'><h1>Title</h1></div>", "<section id='related-work'><h2>Related work</h2><p>Earlier.</p></section>",
             "<section id=on-comments><p>On comments.</p></section>", "<section id=comments><p>A reader's comment.</p></section>",
             "<div class='note notice'>This site uses cookies.</div>",
             "<div class='Share'>Send it</div>", "<div class='box ad'>Buy it</div>", "<div role=navigation>Next</div>"]
    want = "Title\nRelated work\nEarlier.\nOn comments."
    for page in ("<article>{}</article>", "<div class='page nav-fixed' id=header-offset><main>{}</main>Beside</div>"):
        assert main_text.main_text(page.format("".join(parts))) == want
    for name in ("class=related", "id=comments"):
        assert main_text.main_text(f"<div {name}><article>Another text</article></div>") == ""


def test_links_in_an_article_are_text():
    parts = "<h2><a href=a>A linked heading</a></h2><ul><li><a href=b>A linked item</a></ul><p>See <a href=c>the full report</a>"
    assert main_text.main_text(f"<article>{parts}</article>") == "A linked heading\nA linked item\nSee the full report"
    assert main_text.main_text(parts) == ""


def test_quality_model_learns_single_and_joint_effects():
    rng = np.random.default_rng(1)
    x = rng.random((4000, len(quality_gam.STATISTICS)))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality_gam.fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9
    assert quality_gam.fit(x[:0], y[:0]).score(x[:2]).tolist() == [0.5, 0.5]


def test_toxicity_gradients():
    net, rng = toxicity.Network(), np.random.default_rng(0)
    net.w = {k: v.astype(float) for k, v in net.w.items()}
    x, mask, y = rng.normal(size=(9, 4, toxicity.N_INPUTS)), np.ones((9, 4)), np.array([0, 1, 1, 0])
    mask[5:, 2] = 0
    loss = lambda: np.log1p(np.exp(-(2 * y - 1) * net.forward(*net.gates(x), mask))).mean()
    for name, slope in net.slopes(x, mask, y).items():
        at = tuple(int(rng.integers(n)) for n in slope.shape)
        old, values = net.w[name][at], []
        for step in (0.01, -0.01):
            net.w[name][at] = old + step
            values.append(loss())
        net.w[name][at] = old
        assert slope[at] == pytest.approx((values[0] - values[1]) / 0.02, abs=2e-4)


def test_models_on_held_out_documents(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    labels = {r["doc_id"]: r for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    for job, label, least in ((quality_gam.quality_scores, "quality", 0.95), (toxicity.toxicity_scores, "toxic", 0.95)):
        rows = [r for r in job(spark, base).collect() if r["held_out"] and r["doc_id"] in labels]
        assert np.mean([r["predicted"] == labels[r["doc_id"]][label] for r in rows]) > least


def test_empty_tables(docs, spark):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id string, text string")
    for out in (quality_rules.keep_good(none, labels), line_dedup.drop_shared_lines(none), simhash.drop_near_duplicates(none),
                benchmark_spans.remove_benchmark_spans(none, items), passage_dedup.drop_repeated_passages(none),
                bpe.encoded(none, bpe.vocabulary_path()), secret_scan.with_secrets(none),
                quality_gam.scored(none, quality_gam.learn(none, labels)), toxicity.scored(none, toxicity.learn(none, labels))):
        assert out.count() == 0


def test_digest_of_kept_lines(spark, data_dir):
    row = line_dedup.line_dedup(spark, os.path.join(data_dir, "sf0.001")).where("n_dropped = 0").first()
    text = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").where(f"doc_id = {row['doc_id']}").first()["text"]
    assert row["kept_sha256"] == hashlib.sha256(text.encode()).hexdigest()
