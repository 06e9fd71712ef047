"""Ranking, search, phrase statistics, sketches and duplicate detection over ``documents``.

These jobs consume the index: postings, document frequencies and collection
statistics feed BM25 and TF-IDF; the inverted lists seed Boolean and phrase
search over the ``benchmark`` passages; shingles of the token lists find
duplicate documents.  Tokenized documents are staged once per job (see
:mod:`termloom.sources.staging`) when several branches read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.text import token_count, tokens
from termloom.operators import duplicates as D
from termloom.operators import postings as P
from termloom.operators import scoring as S
from termloom.operators import search as Q
from termloom.operators.similar import PIVOTS, most_similar, numbered_terms, tf_idf_document_vectors
from termloom.operators.snippets import EXCERPT, with_excerpts
from termloom.plans.documents import DOC_TOKENS_CTE
from termloom.sources import tables
from termloom.sources.staging import stage

# Minimum number of documents for a reported bigram.
MIN_BIGRAM_DOCS = 5
# Documents whose bigrams one task counts.
BIGRAM_DOCS_PER_TASK = 4096
# Heavy hitters: terms above this share of all tokens.
HEAVY_HITTER_SHARE = 0.001
# Terms that the sketch of frequent terms holds.
TRACKED_TERMS = 200_000
# Relative standard deviation of the distinct-term sketch.
DISTINCT_RSD = 0.01
# Quantiles of document length, and the sketch accuracy (1/accuracy is the rank error).
LENGTH_QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10000


def _tokenized(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """``(doc_id, tokens, doc_len)`` of documents with text, staged for reuse."""
    return stage(P.with_tokens(tables.documents(spark, data_dir)), f"{job}/documents")


def _staged_index(spark: SparkSession, data_dir: str, job: str) -> tuple[DataFrame, DataFrame]:
    """Postings and per-document rows from one staged table.

    Each document contributes one marker row (term null) with its length and
    one row per distinct term, so the corpus is tokenized once and both the
    collection figures and the postings read the staged files.
    """
    docs = P.with_term_counts(P.with_tokens(tables.documents(spark, data_dir)))
    marker = F.struct(F.lit(None).cast("string").alias("term"), F.lit(None).cast("bigint").alias("tf"))
    rows = docs.select("doc_id", "doc_len", F.inline(F.concat(F.array(marker), F.col("counts"))))
    staged = stage(rows, f"{job}/index")
    postings = staged.where(F.col("term").isNotNull()).select("term", "doc_id", "tf", "doc_len")
    return postings, staged.where(F.col("term").isNull()).select("doc_id", "doc_len")


def _collection(docs: DataFrame):
    """Scalar subqueries: the number of documents and their mean token length."""
    stats = docs.select(F.struct(F.count(F.lit(1)).alias("n"), F.avg("doc_len").alias("avgdl")).alias("s"))
    s = stats.scalar()
    return s["n"], s["avgdl"]


def _queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages as ``(item_id, tokens)``; token-free passages take no part."""
    bench = tables.benchmark(spark, data_dir).select("item_id", tokens("text").alias("tokens"))
    return bench.where(F.size("tokens") > 0)


# ---------------------------------------------------------------- weights

def bm25_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posting's BM25 weight (k1 1.2, b 0.75) from tf, length, df, N and avgdl."""
    postings, docs = _staged_index(spark, data_dir, "bm25_weights")
    n, avgdl = _collection(docs)
    return S.bm25_weights(postings, n, avgdl)


def tf_idf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weights and unit-length document vectors."""
    postings, docs = _staged_index(spark, data_dir, "tf_idf_vectors")
    n, _ = _collection(docs)
    return S.tf_idf_vectors(postings, n)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents most like each one by TF-IDF cosine, to offer beside a search hit."""
    postings, docs = _staged_index(spark, data_dir, "similar_documents")
    terms, n_docs = numbered_terms(postings), docs.count()
    pivots = docs.where("doc_len > 0").orderBy(F.xxhash64("doc_id")).limit(PIVOTS).select("doc_id")
    some = postings.join(F.broadcast(pivots), on="doc_id", how="left_semi")
    vectors = tf_idf_document_vectors(postings, terms, F.lit(n_docs), n_docs)
    return most_similar(vectors, sample=tf_idf_document_vectors(some, terms, F.lit(n_docs)))


# ---------------------------------------------------------------- search

def bm25_search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents per benchmark passage by summed BM25 weight.

    Only postings of terms some passage uses are weighted; document
    frequencies of those terms are still counted over the whole corpus.
    """
    all_postings, docs = _staged_index(spark, data_dir, "bm25_search_benchmark")
    n, avgdl = _collection(docs)
    queries = _queries(spark, data_dir)
    used = Q.query_terms(queries).select("term").distinct()
    postings = all_postings.join(used, on="term", how="left_semi")
    # Staged: as small as the queries' vocabulary, it comes to the postings instead of having them shuffled by term.
    doc_freq = stage(S.document_frequency(postings), "bm25_search_benchmark/document_frequencies")
    n_docs = docs.count()
    weights = S.bm25_weights(Q.spread_postings(postings, n_docs), n, avgdl, doc_freq=doc_freq)
    return Q.bm25_top_k(weights, queries, n_docs=n_docs)


def search_result_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents per benchmark passage, each with the excerpt that shows most of the passage's words."""
    best = stage(bm25_search_benchmark(spark, data_dir).select("item_id", "rank", "doc_id"), "best_documents")
    terms = Q.query_terms(_queries(spark, data_dir)).groupBy("item_id").agg(F.collect_set("term").alias("terms"))
    texts = tables.documents(spark, data_dir)
    return with_excerpts(best.join(terms, on="item_id").join(texts, on="doc_id").select("item_id", "rank", "doc_id", "terms", "text"))


def _search_inputs(spark: SparkSession, data_dir: str, job: str):
    docs = _tokenized(spark, data_dir, job)
    postings = P.postings_from_tokens(docs)
    queries = _queries(spark, data_dir)
    used = Q.query_terms(queries).select("term").distinct()
    used_postings = postings.join(used, on="term", how="left_semi")
    doc_freq = used_postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return docs, used_postings, doc_freq, queries


def conjunctive_passage_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boolean AND: documents containing every distinct term of a benchmark passage."""
    docs, postings, doc_freq, queries = _search_inputs(spark, data_dir, "conjunctive_passage_search")
    return Q.conjunctive_matches(docs, postings, doc_freq, queries)


def phrase_passage_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact phrase: documents holding a passage's whole token list contiguously, and how often."""
    docs, postings, doc_freq, queries = _search_inputs(spark, data_dir, "phrase_passage_search")
    return Q.phrase_matches(docs, postings, doc_freq, queries)


# ---------------------------------------------------------------- phrases and sketches

def frequent_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent token pairs in at least five documents, with document and collection frequency.

    Most pairs are rare, so counting them before the shuffle would save little
    and hold nearly all pairs of a task's input in memory.  They are dealt out
    first, to a number of tasks that grows with the documents.
    """
    texts = tables.documents(spark, data_dir)
    tasks = texts.count() // BIGRAM_DOCS_PER_TASK + 1
    docs = P.with_tokens(texts)
    n = F.size("tokens")
    pairs = F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: F.concat(F.element_at("tokens", i), F.lit(" "), F.element_at("tokens", i + 1)),
    )
    # Documents under two tokens get a null pair list and no postings.
    bigrams = docs.select("doc_id", F.when(n >= 2, pairs).alias("tokens"), (n - 1).alias("doc_len"))
    per_doc = P.postings_from_tokens(bigrams)
    agg = per_doc.select("term", "tf").repartition(tasks, "term").groupBy("term").agg(
        F.count(F.lit(1)).cast("bigint").alias("doc_freq"), F.sum("tf").cast("bigint").alias("coll_freq")
    ).where(F.col("doc_freq") >= MIN_BIGRAM_DOCS)
    parts = F.split("term", " ")
    return agg.select(
        F.get(parts, 0).alias("first"), F.get(parts, 1).alias("second"), "doc_freq", "coll_freq"
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct terms estimated with a HyperLogLog++ sketch (1% relative deviation)."""
    postings = P.term_frequencies(tables.documents(spark, data_dir))
    return postings.agg(F.approx_count_distinct("term", DISTINCT_RSD).cast("bigint").alias("n_terms_estimate"))


def approx_doc_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and upper percentiles of document token length from a quantile sketch."""
    lengths = tables.documents(spark, data_dir).select(token_count("text").alias("doc_len"))
    ps = F.array(*[F.lit(p) for p in LENGTH_QUANTILES])
    q = lengths.agg(F.percentile_approx("doc_len", ps, QUANTILE_ACCURACY).alias("q"))
    return q.select(F.posexplode("q").alias("i", "doc_len")).where(F.col("doc_len").isNotNull()).select(
        F.element_at(ps, F.col("i") + 1).cast("double").alias("p"), F.col("doc_len").cast("bigint").alias("doc_len")
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms above 0.1% of all tokens with their counts, from one scan and one sketch per task.

    The sketch never counts too little, and too much by a few hundred-thousandths
    of all tokens at most, so no frequent term is missed.  Its size is fixed; as
    long as it holds every term, counts are exact.
    """
    words = tables.documents(spark, data_dir).select(F.explode(tokens("text")).alias("term"))
    sketch = F.expr(f"approx_top_k(term, {int(1.2 / HEAVY_HITTER_SHARE)}, {TRACKED_TERMS})")
    found = words.agg(F.count("*").alias("total"), sketch.alias("top")).select("total", F.inline("top"))
    return found.where(F.col("count") >= HEAVY_HITTER_SHARE * F.col("total")).select(F.col("item").alias("term"), F.col("count").alias("cf_estimate"))


def approx_term_document_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every term's document frequency, counted by a combining aggregate (exact)."""
    postings = P.term_frequencies(tables.documents(spark, data_dir))
    return postings.groupBy("term").agg(F.count(F.lit(1)).cast("bigint").alias("df_estimate"))


# ---------------------------------------------------------------- duplicates

def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose token lists occur more than once, grouped under the smallest doc_id."""
    docs = tables.documents(spark, data_dir)
    keyed = docs.select("doc_id", D.token_sequence_key(F.col("text")).alias("key"))
    # Staged: the key is read by the group aggregate and by the join back.
    # Token-free documents (null key) are dropped from the staged table.
    staged = stage(keyed, "exact_duplicate_documents/keys").where(F.col("key").isNotNull())
    return D.exact_duplicate_groups(staged)


def _shingle_sets(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Each document's shingle hash set, staged: several branches read it."""
    docs = P.with_tokens(tables.documents(spark, data_dir))
    return stage(D.shingle_sets(docs), f"{job}/shingles")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of documents whose 5-token shingle sets have Jaccard >= 0.8."""
    return D.near_duplicate_pairs(_shingle_sets(spark, data_dir, "near_duplicate_documents"))


def duplicate_document_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the Jaccard >= 0.8 shingle graph, two or more documents each."""
    return D.duplicate_clusters(_shingle_sets(spark, data_dir, "duplicate_document_clusters"))


# ---------------------------------------------------------------- oracles


_BM25_CTE = f"""{DOC_TOKENS_CTE},
cs AS (SELECT count(*)::DOUBLE AS n, avg(len(tokens))::DOUBLE AS avgdl FROM docs),
df AS (SELECT term, count(*)::DOUBLE AS df FROM tf GROUP BY term),
bw AS (SELECT tf.term, tf.doc_id, tf.tf, tf.doc_len,
              (ln(1 + (cs.n - df.df + 0.5) / (df.df + 0.5)) * tf.tf * 2.2
               / (tf.tf + 1.2 * (1 - 0.75 + 0.75 * tf.doc_len / cs.avgdl)))::DOUBLE AS weight
       FROM tf JOIN df USING (term), cs)"""

BM25_WEIGHTS_SQL = f"WITH {_BM25_CTE}\nSELECT term, doc_id, tf, doc_len, weight FROM bw"

_QUERY_CTE = r"""
qt AS (SELECT item_id, regexp_extract_all(regexp_replace(lower(text), '[^a-z0-9_ \t\n\r\f]', '', 'g'), '[a-z0-9_]+') AS tokens
       FROM benchmark WHERE text IS NOT NULL),
q AS (SELECT item_id, tokens FROM qt WHERE len(tokens) > 0),
qterms AS (SELECT DISTINCT item_id, unnest(tokens) AS term FROM q)"""

BM25_SEARCH_BENCHMARK_SQL = f"""WITH {_BM25_CTE}, {_QUERY_CTE},
sc AS (SELECT item_id, doc_id, sum(floor(weight * 1e12)::BIGINT) AS units
       FROM qterms JOIN bw USING (term) GROUP BY item_id, doc_id),
r AS (SELECT *, (row_number() OVER (PARTITION BY item_id ORDER BY units DESC, doc_id))::INTEGER AS rank FROM sc)
SELECT item_id, rank, doc_id, (units / 1e12)::DOUBLE AS score FROM r WHERE rank <= 10"""

SEARCH_RESULT_SNIPPETS_SQL = rf"""WITH {_QUERY_CTE},
best AS ({BM25_SEARCH_BENCHMARK_SQL}),
x AS (SELECT item_id, rank, doc_id, regexp_extract_all(text, '[^ \t\n\r\f]+[ \t\n\r\f]*') AS pieces FROM best JOIN documents USING (doc_id)),
p AS (SELECT item_id, rank, doc_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM x),
t AS (SELECT item_id, rank, doc_id, place, regexp_replace(lower(piece), '[^a-z0-9_]', '', 'g') AS word FROM p),
n AS (SELECT *, row_number() OVER (PARTITION BY item_id, rank ORDER BY place) - 1 AS start, count(*) OVER (PARTITION BY item_id, rank) AS len
      FROM t WHERE word <> ''),
w AS (SELECT n.*, count(DISTINCT term) OVER run AS n_terms, last_value(place) OVER run AS last_place
      FROM n LEFT JOIN qterms ON qterms.item_id = n.item_id AND term = word
      WINDOW run AS (PARTITION BY n.item_id, rank ORDER BY start ROWS BETWEEN CURRENT ROW AND {EXCERPT - 1} FOLLOWING)),
b AS (SELECT * FROM w WHERE start <= greatest(len - {EXCERPT}, 0)
      QUALIFY row_number() OVER (PARTITION BY item_id, rank ORDER BY n_terms DESC, start) = 1)
SELECT b.item_id, b.rank, b.doc_id, b.start, b.n_terms, regexp_replace(string_agg(piece, '' ORDER BY p.place), '[ \t\n\r\f]+$', '') AS snippet
FROM b JOIN p ON p.item_id = b.item_id AND p.rank = b.rank AND p.place BETWEEN b.place AND b.last_place GROUP BY ALL"""

TF_IDF_VECTORS_SQL = f"""WITH {DOC_TOKENS_CTE},
cs AS (SELECT count(*)::DOUBLE AS n FROM docs),
df AS (SELECT term, count(*)::DOUBLE AS df FROM tf GROUP BY term),
w AS (SELECT tf.doc_id, tf.term, tf.tf, (tf.tf * ln(cs.n / df.df))::DOUBLE AS weight FROM tf JOIN df USING (term), cs),
nw AS (SELECT *, sqrt(sum(weight * weight) OVER (PARTITION BY doc_id)) AS norm FROM w)
SELECT doc_id, term, tf, weight, (CASE WHEN norm > 0 THEN weight / norm ELSE 0 END)::DOUBLE AS norm_weight FROM nw"""

CONJUNCTIVE_PASSAGE_SEARCH_SQL = f"""WITH {DOC_TOKENS_CTE}, {_QUERY_CTE},
nq AS (SELECT item_id, count(*) AS k FROM qterms GROUP BY item_id),
hits AS (SELECT item_id, doc_id, count(*) AS c FROM qterms JOIN tf USING (term) GROUP BY item_id, doc_id)
SELECT h.item_id, h.doc_id, (SELECT len(tokens) FROM docs d WHERE d.doc_id = h.doc_id)::BIGINT AS match_len
FROM hits h JOIN nq USING (item_id) WHERE h.c = nq.k"""

PHRASE_PASSAGE_SEARCH_SQL = f"""WITH {DOC_TOKENS_CTE}, {_QUERY_CTE},
pairs AS (SELECT q.item_id, d.doc_id, d.tokens AS dt, q.tokens AS pt FROM q JOIN docs d ON list_contains(d.tokens, q.tokens[1])),
c AS (SELECT item_id, doc_id,
             len(list_filter(range(1, len(dt) - len(pt) + 2), lambda i: dt[i] = pt[1] AND dt[i:i + len(pt) - 1] = pt))::BIGINT AS occurrences
      FROM pairs)
SELECT item_id, doc_id, occurrences FROM c WHERE occurrences > 0"""

FREQUENT_BIGRAMS_SQL = f"""WITH {DOC_TOKENS_CTE},
b AS (SELECT doc_id, unnest(list_zip(tokens[1:len(tokens) - 1], tokens[2:])) AS p FROM docs WHERE len(tokens) >= 2),
bd AS (SELECT p[1] AS first, p[2] AS second, doc_id, count(*) AS c FROM b GROUP BY ALL)
SELECT first, second, count(*)::BIGINT AS doc_freq, sum(c)::BIGINT AS coll_freq
FROM bd GROUP BY first, second HAVING count(*) >= {MIN_BIGRAM_DOCS}"""

APPROX_FREQUENT_TERMS_SQL = f"""WITH {DOC_TOKENS_CTE},
cf AS (SELECT term, sum(tf)::BIGINT AS cf FROM tf GROUP BY term)
SELECT term, cf AS cf_estimate FROM cf WHERE cf >= {HEAVY_HITTER_SHARE} * (SELECT sum(cf) FROM cf)"""

APPROX_TERM_DOCUMENT_FREQUENCIES_SQL = f"""WITH {DOC_TOKENS_CTE}
SELECT term, count(*)::BIGINT AS df_estimate FROM tf GROUP BY term"""

EXACT_DUPLICATE_DOCUMENTS_SQL = f"""WITH {DOC_TOKENS_CTE},
g AS (SELECT doc_id, array_to_string(tokens, ' ') AS k FROM docs WHERE len(tokens) > 0),
s AS (SELECT k, min(doc_id) AS group_id, count(*)::BIGINT AS group_size FROM g GROUP BY k HAVING count(*) >= 2)
SELECT doc_id, group_id, group_size FROM g JOIN s USING (k)"""

_SHINGLES_CTE = f"""{DOC_TOKENS_CTE},
sh AS (SELECT DISTINCT doc_id, CASE WHEN len(tokens) >= 5 THEN array_to_string(tokens[i:i + 4], ' ')
                                    ELSE array_to_string(tokens, ' ') END AS s
       FROM docs, range(1, greatest(len(tokens) - 3, 2)) AS r(i) WHERE len(tokens) > 0),
sz AS (SELECT doc_id, count(*) AS k FROM sh GROUP BY doc_id),
common AS (SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS c FROM sh a JOIN sh b ON a.s = b.s AND a.doc_id < b.doc_id GROUP BY ALL),
pairs AS (SELECT a, b, c::DOUBLE / (ka.k + kb.k - c) AS j, c, ka.k + kb.k - c AS u
          FROM common JOIN sz ka ON ka.doc_id = a JOIN sz kb ON kb.doc_id = b),
near AS (SELECT a, b, j FROM pairs WHERE c * 5 >= u * 4)"""

NEAR_DUPLICATE_DOCUMENTS_SQL = f"""WITH {_SHINGLES_CTE}
SELECT a AS doc_id_a, b AS doc_id_b, j AS jaccard FROM near"""

DUPLICATE_DOCUMENT_CLUSTERS_SQL = f"""WITH RECURSIVE {_SHINGLES_CTE},
e AS (SELECT a AS x, b AS y FROM near UNION SELECT b, a FROM near),
reach(v, w) AS (SELECT x, x FROM e UNION SELECT reach.v, e.y FROM reach JOIN e ON reach.w = e.x),
comp AS (SELECT v, min(w) AS cluster_id FROM reach GROUP BY v),
cs AS (SELECT cluster_id, count(*)::BIGINT AS cluster_size FROM comp GROUP BY cluster_id)
SELECT v AS doc_id, cluster_id, cluster_size FROM comp JOIN cs USING (cluster_id)"""
