"""SQL statements of what the jobs return, over the input tables as views.

Each constant states one job's result in plain SQL (DuckDB dialect) so the
Spark jobs can be checked against an independent formulation. Scores are
written the literal way, one log term per word occurrence and candidate,
which checks the sparse scoring plan rather than repeating it.

Text held as bytes is read through the escaped form of a BLOB cast, where
every byte outside printable ASCII appears as ``\\xNN``: separators are then
a space or an escaped byte 09-0D, and no escaped byte can be part of a word,
exactly as with UTF-8 decoding.
"""

from __future__ import annotations

# --- shared fragments ---------------------------------------------------------

SEPARATORS = r"[ \t\n\x0B\f\r]+"
ESCAPED_SEPARATORS = r"( |\\x0[9A-D])+"
STOP_WORDS = "('A', 'a', 'the', 'an', 'in', 'on', 'and', 'The', 'As', 'as', 'AND')"
IS_WORD = "regexp_full_match(word, '[A-Za-z]{2,}') AND word NOT IN " + STOP_WORDS


def _text_words(source: str, keys: str, text: str = "text") -> str:
    """Word occurrences (keys, word) of a text column."""
    return (
        f"SELECT {keys}, word FROM (SELECT {keys}, unnest(string_split_regex(coalesce({text}, ''), "
        f"'{SEPARATORS}')) AS word FROM {source}) WHERE {IS_WORD}"
    )


def _blob_words(source: str, keys: str, blob: str = "content") -> str:
    """Word occurrences (keys, word) of a binary column."""
    return (
        f"SELECT {keys}, word FROM (SELECT {keys}, unnest(string_split_regex(coalesce({blob}, ''::BLOB)::VARCHAR, "
        f"'{ESCAPED_SEPARATORS}')) AS word FROM {source}) WHERE {IS_WORD}"
    )


def _model(train_words: str, train_docs: str) -> str:
    """doc_counts, total_docs, word_counts and token_totals from training words and documents."""
    return f"""
doc_counts AS (SELECT label, count(*) AS doc_count FROM {train_docs} GROUP BY label),
total_docs AS (SELECT sum(doc_count) AS n FROM doc_counts),
word_counts AS (SELECT label, word, count(*) AS word_count FROM {train_words} GROUP BY label, word),
token_totals AS (SELECT label, sum(word_count)::BIGINT AS token_total FROM word_counts GROUP BY label)"""


def _cands(denominator: str = "t.token_total", where: str = "", name: str = "cands") -> str:
    return f"""
{name} AS (SELECT d.label, log10(d.doc_count / n.n) AS log_prior, {denominator} AS den
          FROM doc_counts d JOIN token_totals t USING (label) CROSS JOIN total_docs n
          WHERE t.token_total > 0 {where})"""


def _scores(
    test_docs: str, test_words: str, keys: list[str], cands: str = "cands", prefix: str = "", carry=("label",)
) -> str:
    """{prefix}scores(keys..., carried columns, candidate, score) for every test document and candidate."""
    on = " AND ".join(f"ws.{k} IS NOT DISTINCT FROM t.{k}" for k in keys)
    tk = ", ".join(f"tw.{k}" for k in keys)
    sel = ", ".join(f"t.{k}" for k in [*keys, *[c for c in carry if c not in keys]])
    return f"""
{prefix}word_scores AS (SELECT {tk}, c.label AS candidate,
                       sum(log10((coalesce(wc.word_count, 0) + 1) / c.den)) AS s
                FROM {test_words} tw CROSS JOIN {cands} c
                LEFT JOIN word_counts wc ON wc.label = c.label AND wc.word = tw.word
                GROUP BY {tk}, c.label),
{prefix}scores AS (SELECT {sel}, c.label AS candidate, c.log_prior + coalesce(ws.s, 0) AS score
           FROM {test_docs} t CROSS JOIN {cands} c
           LEFT JOIN {prefix}word_scores ws ON {on} AND ws.candidate = c.label)"""


def _best(keys: list[str], scores: str = "scores", name: str = "best") -> str:
    """{name}(keys..., predicted, score) under the tie rule."""
    k = ", ".join(keys)
    on = " AND ".join(f"s.{x} IS NOT DISTINCT FROM b.{x}" for x in keys)
    bk = ", ".join(f"b.{x}" for x in keys)
    return f"""
{name}_tops AS (SELECT {k}, max(score) AS top FROM {scores} GROUP BY {k}),
{name} AS (SELECT {bk}, min(s.candidate) AS predicted, b.top AS score
         FROM {name}_tops b JOIN {scores} s ON {on} AND s.score >= b.top - 1e-9 * abs(b.top)
         GROUP BY {bk}, b.top)"""


def _report(preds: str) -> str:
    """The evaluation report (scope, label, tp, fn, fp, tn, precision, recall, f1) of (label, predicted) rows."""
    return f"""
ev AS (SELECT label, predicted FROM {preds} WHERE label IS NOT NULL),
classes AS (SELECT label AS c FROM ev UNION SELECT predicted FROM ev WHERE predicted IS NOT NULL),
conf0 AS (SELECT c AS label,
                 count(*) FILTER (WHERE ev.label = c AND ev.predicted = c) AS tp,
                 count(*) FILTER (WHERE ev.label = c AND ev.predicted IS DISTINCT FROM c) AS fn,
                 count(*) FILTER (WHERE ev.predicted = c AND ev.label <> c) AS fp,
                 count(*) AS n
          FROM classes CROSS JOIN ev GROUP BY c),
conf AS (SELECT label, tp, fn, fp, n - tp - fn - fp AS tn FROM conf0),
per_class AS (SELECT label, tp, fn, fp, tn,
                     CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
                     CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
              FROM conf),
per_class_f1 AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1
                 FROM per_class),
micro0 AS (SELECT coalesce(sum(tp), 0)::BIGINT AS tp, coalesce(sum(fn), 0)::BIGINT AS fn,
                  coalesce(sum(fp), 0)::BIGINT AS fp, coalesce(sum(tn), 0)::BIGINT AS tn FROM conf),
micro AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
                    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM micro0),
macro AS (SELECT CASE WHEN count(precision) = count(*) THEN avg(precision) END AS precision,
                 CASE WHEN count(recall) = count(*) THEN avg(recall) END AS recall,
                 CASE WHEN count(f1) = count(*) THEN avg(f1) END AS f1 FROM per_class_f1),
report AS (
  SELECT 'class' AS scope, label, tp::BIGINT AS tp, fn::BIGINT AS fn, fp::BIGINT AS fp, tn::BIGINT AS tn,
         precision, recall, f1 FROM per_class_f1
  UNION ALL
  SELECT 'micro', NULL, tp, fn, fp, tn, precision, recall,
         CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END FROM micro
  UNION ALL
  SELECT 'macro', NULL, NULL, NULL, NULL, NULL, precision, recall, f1 FROM macro)"""


# --- the shared documents table: standard task --------------------------------

_STANDARD = f"""
docs AS (SELECT doc_id, lang AS label, text FROM documents),
train AS (SELECT doc_id, label, text FROM docs WHERE doc_id % 10 < 7 AND label IS NOT NULL),
test AS (SELECT doc_id, label, text FROM docs WHERE doc_id % 10 >= 7),
train_words AS ({_text_words("train", "doc_id, label")}),
test_words AS ({_text_words("test", "doc_id")}),
{_model("train_words", "train")}"""

_STANDARD_SCORES = _STANDARD + "," + _cands() + "," + _scores("test", "test_words", ["doc_id"])

TOKEN_COUNTS_SQL = f"""
SELECT doc_id, token, count(*) AS n
FROM (SELECT doc_id, unnest(string_split_regex(coalesce(text, ''), '{SEPARATORS}')) AS token FROM documents)
WHERE token <> '' GROUP BY doc_id, token"""

DOCUMENT_WORD_COUNTS_SQL = f"""
WITH w AS ({_text_words("documents", "doc_id")})
SELECT doc_id, word, count(*) AS tf FROM w GROUP BY doc_id, word"""

DOCUMENT_LENGTHS_SQL = f"""
WITH t AS (SELECT doc_id, unnest(string_split_regex(coalesce(text, ''), '{SEPARATORS}')) AS word FROM documents),
c AS (SELECT doc_id, count(*) FILTER (WHERE word <> '') AS tokens, count(*) FILTER (WHERE {IS_WORD}) AS words
      FROM t GROUP BY doc_id)
SELECT d.doc_id, coalesce(c.tokens, 0) AS tokens, coalesce(c.words, 0) AS words
FROM documents d LEFT JOIN c USING (doc_id)"""

CUSTOM_STOP_LIST_WORD_COUNTS_SQL = f"""
WITH stops AS (SELECT DISTINCT word FROM stop_lists WHERE list_id = 2 AND word IS NOT NULL),
t AS (SELECT doc_id, unnest(string_split_regex(coalesce(text, ''), '{SEPARATORS}')) AS word FROM documents)
SELECT doc_id, word, count(*) AS tf FROM t
WHERE regexp_full_match(word, '[A-Za-z]{{2,}}') AND word NOT IN (SELECT word FROM stops)
GROUP BY doc_id, word"""

COMPOUND_SPLIT_WORD_COUNTS_SQL = f"""
WITH t AS (SELECT doc_id, unnest(string_split_regex(coalesce(text, ''), '{SEPARATORS}')) AS token FROM documents),
p AS (SELECT doc_id, unnest(CASE WHEN contains(token, '.') THEN string_split(token, '.')
                                 WHEN contains(token, '-') THEN string_split(token, '-')
                                 ELSE [token] END) AS word FROM t)
SELECT doc_id, word, count(*) AS tf FROM p WHERE {IS_WORD} GROUP BY doc_id, word"""

REJECTED_TRAINING_TOKENS_SQL = f"""
WITH train AS (SELECT lang AS label, text FROM documents WHERE doc_id % 10 < 7 AND lang IS NOT NULL),
t AS (SELECT label, unnest(string_split_regex(coalesce(text, ''), '{SEPARATORS}')) AS token FROM train),
r AS (SELECT label, token,
             CASE WHEN NOT regexp_full_match(token, '[A-Za-z]{{2,}}') THEN 'pattern'
                  WHEN token IN {STOP_WORDS} THEN 'stop_word' END AS reason
      FROM t WHERE token <> '')
SELECT label, token, reason, count(*) AS n FROM r WHERE reason IS NOT NULL GROUP BY label, token, reason"""

CLASS_DOC_COUNTS_SQL = f"WITH {_STANDARD} SELECT label, doc_count FROM doc_counts"
CLASS_WORD_COUNTS_SQL = f"WITH {_STANDARD} SELECT label, word, word_count FROM word_counts"
CLASS_TOKEN_TOTALS_SQL = f"WITH {_STANDARD} SELECT label, token_total FROM token_totals"
CLASS_PRIORS_SQL = f"WITH {_STANDARD} SELECT label, doc_count, doc_count / n AS prior FROM doc_counts CROSS JOIN total_docs"

WORD_LIKELIHOODS_SQL = f"""WITH {_STANDARD}
SELECT w.label, w.word, w.word_count, t.token_total, (w.word_count + 1) / t.token_total AS likelihood
FROM word_counts w JOIN token_totals t USING (label)"""

UNSEEN_WORD_LIKELIHOODS_SQL = f"""WITH {_STANDARD}
SELECT label, token_total, 1 / token_total AS likelihood FROM token_totals WHERE token_total > 0"""

MODEL_SUMMARY_SQL = f"""WITH {_STANDARD},
vocab AS (SELECT label, count(*) AS distinct_words FROM word_counts GROUP BY label)
SELECT d.label, d.doc_count, d.doc_count / n.n AS prior,
       coalesce(t.token_total, 0)::BIGINT AS token_total, coalesce(v.distinct_words, 0)::BIGINT AS distinct_words,
       CASE WHEN t.token_total > 0 THEN 1 / t.token_total END AS unseen_likelihood,
       coalesce(t.token_total, 0) > 0 AS candidate
FROM doc_counts d CROSS JOIN total_docs n LEFT JOIN token_totals t USING (label) LEFT JOIN vocab v USING (label)"""

HELD_OUT_CANDIDATE_PAIRS_SQL = f"""WITH {_STANDARD},{_cands()}
SELECT t.doc_id, t.label, c.label AS candidate FROM test t CROSS JOIN cands c"""

HELD_OUT_WORD_EVIDENCE_SQL = f"""WITH {_STANDARD},{_cands()},
tf AS (SELECT doc_id, word, count(*) AS tf FROM test_words GROUP BY doc_id, word)
SELECT tf.doc_id, t.label, c.label AS candidate, tf.word, tf.tf,
       log10((coalesce(wc.word_count, 0) + 1) / c.den) AS log_likelihood
FROM tf JOIN test t USING (doc_id) CROSS JOIN cands c
LEFT JOIN word_counts wc ON wc.label = c.label AND wc.word = tf.word"""

HELD_OUT_SCORES_SQL = f"""WITH {_STANDARD_SCORES}
SELECT doc_id, label, candidate, score FROM scores"""

HELD_OUT_LANGUAGE_PREDICTIONS_SQL = f"""WITH {_STANDARD_SCORES},{_best(["doc_id", "label"])}
SELECT doc_id, label, predicted, score FROM best"""

_LAPLACE = (
    _STANDARD
    + ",\nvocabulary AS (SELECT count(DISTINCT word) AS v FROM word_counts),"
    + _cands("t.token_total + (SELECT v FROM vocabulary)")
    + ","
    + _scores("test", "test_words", ["doc_id"])
)

LAPLACE_LANGUAGE_PREDICTIONS_SQL = f"""WITH {_LAPLACE},{_best(["doc_id", "label"])}
SELECT doc_id, label, predicted, score FROM best"""

SUBSET_LANGUAGE_PREDICTIONS_SQL = f"""WITH {_STANDARD},{_cands(where="AND d.label IN ('de', 'en')")},
{_scores("test", "test_words", ["doc_id"])},{_best(["doc_id", "label"])}
SELECT doc_id, label, predicted, score FROM best"""

SCORE_MARGINS_SQL = f"""WITH {_STANDARD_SCORES},{_best(["doc_id", "label"])},
others AS (SELECT s.* FROM scores s JOIN best b ON s.doc_id = b.doc_id WHERE s.candidate <> b.predicted),
tops2 AS (SELECT doc_id, max(score) AS top FROM others GROUP BY doc_id),
second AS (SELECT b.doc_id, min(o.candidate) AS runner_up, b.top AS second_score
           FROM tops2 b JOIN others o ON o.doc_id = b.doc_id AND o.score >= b.top - 1e-9 * abs(b.top)
           GROUP BY b.doc_id, b.top)
SELECT b.doc_id, b.label, b.predicted, b.score AS best_score, s.runner_up, s.second_score,
       b.score - s.second_score AS gap
FROM best b LEFT JOIN second s USING (doc_id)"""

_PREDICTIONS = _STANDARD_SCORES + "," + _best(["doc_id", "label"])

SMOOTHING_COMPARISON_SQL = f"""WITH {_STANDARD},
vocabulary AS (SELECT count(DISTINCT word) AS v FROM word_counts),{_cands()},
{_cands("t.token_total + (SELECT v FROM vocabulary)", name="laplace_cands")},
{_scores("test", "test_words", ["doc_id"])},
{_scores("test", "test_words", ["doc_id"], cands="laplace_cands", prefix="laplace_")},
{_best(["doc_id", "label"])},{_best(["doc_id", "label"], "laplace_scores", "laplace_best")}
SELECT d.label, count(*) AS test_documents,
       count(*) FILTER (WHERE d.predicted = d.label) AS correct_default,
       count(*) FILTER (WHERE l.predicted = d.label) AS correct_laplace
FROM best d JOIN laplace_best l USING (doc_id) WHERE d.label IS NOT NULL GROUP BY d.label"""

TOP_CLASS_WORDS_SQL = f"""WITH {_STANDARD},
word_all AS (SELECT word, sum(word_count) AS n_all FROM word_counts GROUP BY word),
grand AS (SELECT sum(token_total) AS g FROM token_totals),
scored AS (SELECT w.label, w.word, w.word_count,
                  log10((w.word_count + 1) / t.token_total)
                  - log10((a.n_all - w.word_count + 1) / nullif(grand.g - t.token_total, 0)) AS log_ratio
           FROM word_counts w JOIN word_all a USING (word) JOIN token_totals t USING (label) CROSS JOIN grand),
ranked AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY log_ratio DESC NULLS LAST, word) AS rank FROM scored)
SELECT label, rank, word, word_count, log_ratio FROM ranked WHERE rank <= 10"""

MISCLASSIFIED_HELD_OUT_SQL = f"""WITH {_STANDARD_SCORES},{_best(["doc_id", "label"])}
SELECT b.doc_id, b.label, b.predicted, b.score, s.score AS label_score, b.score - s.score AS margin
FROM best b LEFT JOIN scores s ON s.doc_id = b.doc_id AND s.candidate = b.label
WHERE b.label IS NOT NULL AND b.predicted <> b.label"""

_HELD_OUT_REPORT = _PREDICTIONS + "," + _report("best")

HELD_OUT_CONFUSION_MATRIX_SQL = f"""WITH {_PREDICTIONS}
SELECT label, predicted, count(*) AS n FROM best WHERE label IS NOT NULL GROUP BY label, predicted"""

HELD_OUT_CONFUSION_SQL = f"WITH {_HELD_OUT_REPORT} SELECT label, tp, fn, fp, tn FROM report WHERE scope = 'class'"
HELD_OUT_CLASS_METRICS_SQL = (
    f"WITH {_HELD_OUT_REPORT} SELECT label, precision, recall, f1 FROM report WHERE scope = 'class'"
)
HELD_OUT_MICRO_METRICS_SQL = (
    f"WITH {_HELD_OUT_REPORT} SELECT tp, fn, fp, tn, precision, recall, f1 FROM report WHERE scope = 'micro'"
)
HELD_OUT_MACRO_METRICS_SQL = f"WITH {_HELD_OUT_REPORT} SELECT precision, recall, f1 FROM report WHERE scope = 'macro'"
HELD_OUT_EVALUATION_REPORT_SQL = f"WITH {_HELD_OUT_REPORT} SELECT * FROM report"


def _flag_report(flag: str) -> str:
    corpus = f"""
docs AS (SELECT d.doc_id, CAST(l.{flag} AS VARCHAR) AS label, d.text
         FROM documents d JOIN labels l USING (doc_id) WHERE l.{flag} IS NOT NULL),
train AS (SELECT * FROM docs WHERE doc_id % 10 < 7),
test AS (SELECT * FROM docs WHERE doc_id % 10 >= 7),
train_words AS ({_text_words("train", "doc_id, label")}),
test_words AS ({_text_words("test", "doc_id")}),
{_model("train_words", "train")}"""
    return (
        f"WITH {corpus},{_cands()},{_scores('test', 'test_words', ['doc_id'])},"
        f"{_best(['doc_id', 'label'])},{_report('best')} SELECT * FROM report"
    )


QUALITY_FLAG_REPORT_SQL = _flag_report("quality")
TOXIC_FLAG_REPORT_SQL = _flag_report("toxic")

LANGUAGE_SPLIT_CENSUS_SQL = """
SELECT lang AS label, count(*) FILTER (WHERE doc_id % 10 < 7) AS train,
       count(*) FILTER (WHERE doc_id % 10 >= 7) AS test, count(*) AS total
FROM documents GROUP BY lang"""

# --- the file corpus listing ---------------------------------------------------

_ENTRIES = r"""
entries AS (SELECT path, length, modification_time, content,
                   regexp_matches(path, '^/corpus/(train|test)/[^/]+/[^/]+$') AS in_layout,
                   split_part(path, '/', 3) AS split, split_part(path, '/', 4) AS label,
                   split_part(path, '/', 5) AS name
            FROM news_files),
files AS (SELECT split, label, name AS doc_id, content, length FROM entries
          WHERE in_layout AND NOT (starts_with(name, '.') OR starts_with(name, '_')) AND length > 0)"""

_FILE_MODEL = f"""{_ENTRIES},
train AS (SELECT label, doc_id, content FROM files WHERE split = 'train'),
test AS (SELECT label, doc_id, content FROM files WHERE split = 'test'),
train_words AS ({_blob_words("train", "label, doc_id")}),
test_words AS ({_blob_words("test", "label, doc_id")}),
{_model("train_words", "train")}"""

QUARANTINED_ENTRIES_SQL = f"""WITH {_ENTRIES}
SELECT path,
       CASE WHEN NOT in_layout THEN 'outside_layout'
            WHEN starts_with(name, '.') OR starts_with(name, '_') THEN 'hidden'
            ELSE 'empty' END AS reason,
       length, modification_time
FROM entries
WHERE NOT in_layout OR starts_with(name, '.') OR starts_with(name, '_') OR length = 0"""

SPLIT_CLASS_COUNTS_WITH_EMPTY_FILES_SQL = f"""WITH {_ENTRIES}
SELECT split, label, count(*) AS documents, count(*) FILTER (WHERE length = 0) AS empty_documents
FROM entries WHERE in_layout AND NOT (starts_with(name, '.') OR starts_with(name, '_'))
GROUP BY split, label"""

FILE_CORPUS_CENSUS_SQL = f"""WITH {_ENTRIES}
SELECT label, count(*) FILTER (WHERE split = 'train') AS train, count(*) FILTER (WHERE split = 'test') AS test,
       count(*) AS total FROM files GROUP BY label"""

FILE_CORPUS_MODEL_SQL = f"""WITH {_FILE_MODEL}
SELECT w.label, w.word, w.word_count, d.doc_count, t.token_total
FROM word_counts w JOIN doc_counts d USING (label) JOIN token_totals t USING (label)"""

FILE_CORPUS_MODEL_RECORDS_SQL = f"""WITH {_FILE_MODEL}
SELECT 'doc_counts' AS kind, label AS key, doc_count::INTEGER AS value FROM doc_counts
UNION ALL SELECT 'word_counts', label || '@' || word, word_count::INTEGER FROM word_counts
UNION ALL SELECT 'token_totals', label, token_total::INTEGER FROM token_totals"""

FILE_CORPUS_RECORDS_SQL = f"""WITH {_ENTRIES}
SELECT split, label || '@' || doc_id AS key, content AS value FROM files"""

_FILE_PREDICTIONS = (
    _FILE_MODEL + "," + _cands() + "," + _scores("test", "test_words", ["label", "doc_id"])
    + "," + _best(["label", "doc_id"])
)

TEST_CORPUS_PREDICTIONS_SQL = f"WITH {_FILE_PREDICTIONS} SELECT label, doc_id, predicted, score FROM best"
TEST_CORPUS_EVALUATION_REPORT_SQL = f"WITH {_FILE_PREDICTIONS},{_report('best')} SELECT * FROM report"

# --- stored data ------------------------------------------------------------------

_PACKED = """
packed AS (SELECT key, count(*) AS copies, min(value) AS lo, max(value) AS hi FROM packed_docs GROUP BY key),
packed_docs_ok AS (SELECT split_part(key, '@', 1) AS label,
                          CASE WHEN position('@' IN key) > 0 THEN substr(key, position('@' IN key) + 1) ELSE '' END AS doc_id,
                          lo AS content
                   FROM packed WHERE lo = hi)"""

PACKED_CORPUS_MODEL_SQL = f"""WITH {_PACKED},
train_words AS ({_blob_words("packed_docs_ok", "label, doc_id")}),
{_model("train_words", "packed_docs_ok")}
SELECT w.label, w.word, w.word_count, d.doc_count, t.token_total
FROM word_counts w JOIN doc_counts d USING (label) JOIN token_totals t USING (label)"""

PACKED_CORPUS_EVALUATION_REPORT_SQL = f"""WITH {_FILE_MODEL},{_PACKED},{_cands()},
packed_words AS ({_blob_words("packed_docs_ok", "label, doc_id")}),
{_scores("packed_docs_ok", "packed_words", ["label", "doc_id"])},{_best(["label", "doc_id"])},{_report("best")}
SELECT * FROM report"""

_RUNS = r"""
runs AS (SELECT DISTINCT run_id, key, value, written_at FROM prediction_runs),
parsed AS (SELECT run_id, split_part(key, '@', 1) AS label,
                  CASE WHEN position('@' IN key) > 0 THEN substr(key, position('@' IN key) + 1) ELSE '' END AS doc_id,
                  CASE WHEN value <> '' THEN split_part(value, '@', 1) END AS predicted,
                  CASE WHEN position('@' IN value) > 0
                            AND regexp_full_match(substr(value, position('@' IN value) + 1),
                                '(?i)\s*[+-]?((\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)\s*')
                       THEN TRY_CAST(substr(value, position('@' IN value) + 1) AS DOUBLE) END AS score,
                  written_at
           FROM runs),
latest AS (SELECT label, doc_id, predicted, score, run_id, written_at FROM parsed
           QUALIFY row_number() OVER (PARTITION BY label, doc_id ORDER BY written_at DESC, run_id DESC) = 1)"""

PARSED_PREDICTION_RECORDS_SQL = f"""WITH {_RUNS}
SELECT run_id, label, doc_id, predicted, score, written_at, predicted IS NULL OR score IS NULL AS malformed
FROM parsed"""

LATEST_PREDICTIONS_SQL = f"WITH {_RUNS} SELECT * FROM latest"

LATEST_PREDICTIONS_REPORT_SQL = f"""WITH {_RUNS},
usable AS (SELECT label, predicted FROM latest WHERE predicted IS NOT NULL AND predicted <> ''),
{_report("usable")} SELECT * FROM report"""


def _per_run_report(sources: str, rows: str) -> str:
    # The report of each run: the single-run statement with the run id added
    # to every grouping and join.
    return f"""WITH {sources},
ev AS ({rows}),
classes AS (SELECT run_id, label AS c FROM ev UNION SELECT run_id, predicted FROM ev),
conf0 AS (SELECT k.run_id, k.c AS label,
                 count(*) FILTER (WHERE ev.label = k.c AND ev.predicted = k.c) AS tp,
                 count(*) FILTER (WHERE ev.label = k.c AND ev.predicted <> k.c) AS fn,
                 count(*) FILTER (WHERE ev.predicted = k.c AND ev.label <> k.c) AS fp,
                 count(*) AS n
          FROM classes k JOIN ev ON ev.run_id = k.run_id GROUP BY k.run_id, k.c),
conf AS (SELECT run_id, label, tp, fn, fp, n - tp - fn - fp AS tn FROM conf0),
per_class AS (SELECT run_id, label, tp, fn, fp, tn,
                     CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
                     CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM conf),
pcf AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1
        FROM per_class),
micro0 AS (SELECT run_id, sum(tp)::BIGINT AS tp, sum(fn)::BIGINT AS fn, sum(fp)::BIGINT AS fp, sum(tn)::BIGINT AS tn
           FROM conf GROUP BY run_id),
micro AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
                    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM micro0)
SELECT run_id, 'class' AS scope, label, tp, fn, fp, tn, precision, recall, f1 FROM pcf
UNION ALL
SELECT run_id, 'micro', NULL, tp, fn, fp, tn, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END FROM micro
UNION ALL
SELECT run_id, 'macro', NULL, NULL, NULL, NULL, NULL,
       CASE WHEN count(precision) = count(*) THEN avg(precision) END,
       CASE WHEN count(recall) = count(*) THEN avg(recall) END,
       CASE WHEN count(f1) = count(*) THEN avg(f1) END
FROM pcf GROUP BY run_id"""


PER_RUN_EVALUATION_REPORT_SQL = _per_run_report(
    _RUNS, "SELECT run_id, label, predicted FROM parsed WHERE label IS NOT NULL AND predicted IS NOT NULL AND predicted <> ''"
)

RUN_CHANGES_SQL = f"""WITH {_RUNS},
paired AS (SELECT p.*, (SELECT max(q.run_id) FROM parsed q WHERE q.label = p.label AND q.doc_id = p.doc_id AND q.run_id < p.run_id
                        AND q.predicted <> '') AS earlier
           FROM parsed p WHERE p.predicted <> ''),
compared AS (SELECT DISTINCT p.run_id, p.label, p.doc_id, p.written_at, o.predicted IS NOT NULL AS seen,
                    p.predicted = p.label AS is_right, o.predicted = p.label AS was_right
             FROM paired p LEFT JOIN parsed o ON o.run_id = p.earlier AND o.label = p.label AND o.doc_id = p.doc_id)
SELECT run_id, label, count(*) AS documents, count(*) FILTER (WHERE NOT seen) AS first_scored,
       count(*) FILTER (WHERE is_right AND was_right) AS kept_right,
       count(*) FILTER (WHERE is_right AND NOT was_right) AS fixed,
       count(*) FILTER (WHERE NOT is_right AND was_right) AS broken,
       count(*) FILTER (WHERE NOT is_right AND NOT was_right) AS kept_wrong
FROM compared GROUP BY run_id, label"""

# Cross-validation: every fold's counts are those of the four others. Fold -1 stands for all folds together.
_FOLDS = f"""
docs AS (SELECT doc_id, ((doc_id % 5) + 5) % 5 AS fold, lang AS label, text FROM documents WHERE lang IS NOT NULL),
words AS ({_text_words("docs", "doc_id, fold, label")}),
folds AS (SELECT unnest([0, 1, 2, 3, 4]) AS fold),
fold_docs AS (SELECT f.fold, d.label, count(*) AS doc_count FROM folds f JOIN docs d ON d.fold <> f.fold GROUP BY ALL),
fold_words AS (SELECT f.fold, w.label, w.word, count(*) AS word_count FROM folds f JOIN words w ON w.fold <> f.fold GROUP BY ALL),
fold_cands AS (SELECT d.fold, d.label, log10(d.doc_count / sum(d.doc_count) OVER (PARTITION BY d.fold)) AS log_prior, t.den
               FROM fold_docs d LEFT JOIN (SELECT fold, label, sum(word_count) AS den FROM fold_words GROUP BY ALL) t USING (fold, label)),
word_scores AS (SELECT w.doc_id, c.label AS candidate, sum(log10((coalesce(n.word_count, 0) + 1) / c.den)) AS s
                FROM words w JOIN fold_cands c USING (fold)
                LEFT JOIN fold_words n ON n.fold = w.fold AND n.label = c.label AND n.word = w.word GROUP BY ALL),
scores AS (SELECT d.doc_id, d.fold, d.label, c.label AS candidate, c.log_prior + coalesce(w.s, 0) AS score
           FROM docs d JOIN fold_cands c ON c.fold = d.fold AND c.den > 0
           LEFT JOIN word_scores w ON w.doc_id = d.doc_id AND w.candidate = c.label),
{_best(["doc_id", "fold", "label"])}"""

CROSS_VALIDATION_SQL = "SELECT nullif(run_id, -1) AS fold, * EXCLUDE (run_id) FROM (" + _per_run_report(
    _FOLDS, "SELECT fold AS run_id, label, predicted FROM best UNION ALL SELECT -1, label, predicted FROM best"
) + ")"

_SAVED = """
saved_words AS (SELECT CASE WHEN position('@' IN key) > 0 THEN regexp_extract(key, '^(.*)@[^@]*$', 1) ELSE key END AS label,
                       CASE WHEN position('@' IN key) > 0 THEN regexp_extract(key, '@([^@]*)$', 1) END AS word,
                       (CASE WHEN value < 0 THEN value::BIGINT + 4294967296 ELSE value END)::BIGINT AS word_count,
                       value < 0 AS wrapped
                FROM saved_word_counts),
saved_classes AS (SELECT key AS label,
                         max(CASE WHEN kind = 'doc_count'
                                  THEN (CASE WHEN value < 0 THEN value::BIGINT + 4294967296 ELSE value END) END)::BIGINT AS doc_count,
                         max(CASE WHEN kind = 'token_total'
                                  THEN (CASE WHEN value < 0 THEN value::BIGINT + 4294967296 ELSE value END) END)::BIGINT AS token_total
                  FROM saved_class_counts GROUP BY key)"""

SAVED_WORD_COUNTS_SQL = f"WITH {_SAVED} SELECT label, word, word_count, wrapped FROM saved_words"
SAVED_CLASS_COUNTS_SQL = f"WITH {_SAVED} SELECT label, doc_count, token_total FROM saved_classes"

SAVED_MODEL_PROBLEMS_SQL = f"""WITH {_SAVED},
sums AS (SELECT label, sum(word_count) AS s FROM saved_words GROUP BY label),
k AS (SELECT coalesce(c.label, s.label) AS label, c.doc_count, c.token_total, s.s
      FROM saved_classes c FULL JOIN sums s ON c.label = s.label)
SELECT label, 'wrapped_count' AS problem, word AS detail FROM saved_words WHERE wrapped
UNION ALL SELECT label, 'no_total', NULL FROM k WHERE doc_count IS NOT NULL AND token_total IS NULL
UNION ALL SELECT label, 'no_doc_count', NULL FROM k WHERE doc_count IS NULL AND (s IS NOT NULL OR token_total IS NOT NULL)
UNION ALL SELECT label, 'total_mismatch', CAST(coalesce(s, 0) AS VARCHAR) FROM k
          WHERE token_total IS NOT NULL AND token_total <> coalesce(s, 0)
UNION ALL SELECT label, 'at_in_label', NULL FROM k WHERE contains(label, '@')"""

_SAVED_MODEL = f"""{_SAVED},
doc_counts AS (SELECT label, doc_count FROM saved_classes WHERE doc_count IS NOT NULL),
total_docs AS (SELECT sum(doc_count) AS n FROM doc_counts),
word_counts AS (SELECT label, word, word_count FROM saved_words),
token_totals AS (SELECT label, token_total FROM saved_classes WHERE token_total IS NOT NULL)"""

SAVED_MODEL_TEST_PREDICTIONS_SQL = f"""WITH {_ENTRIES},{_SAVED_MODEL},{_cands()},
test AS (SELECT label, doc_id, content FROM files WHERE split = 'test'),
test_words AS ({_blob_words("test", "label, doc_id")}),
{_scores("test", "test_words", ["label", "doc_id"])},{_best(["label", "doc_id"])}
SELECT label, doc_id, predicted, score FROM best"""

MERGED_SAVED_MODEL_SQL = f"""WITH {_FILE_MODEL},{_SAVED},
m_docs AS (SELECT label, sum(doc_count)::BIGINT AS doc_count FROM (
             SELECT label, doc_count FROM saved_classes WHERE doc_count IS NOT NULL
             UNION ALL SELECT label, doc_count FROM doc_counts) GROUP BY label),
m_words AS (SELECT label, word, sum(word_count)::BIGINT AS word_count FROM (
             SELECT label, word, word_count FROM saved_words UNION ALL SELECT label, word, word_count FROM word_counts)
            GROUP BY label, word),
m_totals AS (SELECT label, sum(token_total)::BIGINT AS token_total FROM (
             SELECT label, token_total FROM saved_classes WHERE token_total IS NOT NULL
             UNION ALL SELECT label, token_total FROM token_totals) GROUP BY label)
SELECT w.label, w.word, w.word_count, d.doc_count, t.token_total
FROM m_words w LEFT JOIN m_docs d USING (label) LEFT JOIN m_totals t USING (label)"""

WORD_DRIFT_SQL = f"""WITH {_FILE_MODEL},{_SAVED},
counts AS (SELECT coalesce(s.label, n.label) AS label, coalesce(s.word, n.word) AS word,
                  coalesce(s.word_count, 0)::BIGINT AS saved_count, coalesce(n.word_count, 0)::BIGINT AS new_count
           FROM saved_words s FULL JOIN word_counts n ON s.label = n.label AND s.word = n.word),
totals AS (SELECT *, nullif(sum(saved_count) OVER (PARTITION BY label), 0) AS saved_total,
                  nullif(sum(new_count) OVER (PARTITION BY label), 0) AS new_total FROM counts)
SELECT label, word, saved_count, new_count, saved_count / saved_total AS saved_share, new_count / new_total AS new_share,
       new_count / new_total - saved_count / saved_total AS change,
       CASE WHEN saved_total IS NOT NULL AND new_total IS NOT NULL
            THEN row_number() OVER (PARTITION BY label ORDER BY abs(new_count::HUGEINT * saved_total::HUGEINT
                                    - saved_count::HUGEINT * new_total::HUGEINT) DESC, word) END AS rank
FROM totals"""

MODEL_COMPARISON_SQL = f"""
WITH results AS (
  SELECT 'saved' AS model, count(*) AS test_documents, count(*) FILTER (WHERE predicted = label) AS correct
  FROM ({SAVED_MODEL_TEST_PREDICTIONS_SQL})
  UNION ALL SELECT 'new', count(*), count(*) FILTER (WHERE predicted = label) FROM ({TEST_CORPUS_PREDICTIONS_SQL}))
SELECT model, test_documents, correct,
       (model = 'new') = (max(correct) FILTER (WHERE model = 'new') OVER () > max(correct) FILTER (WHERE model = 'saved') OVER ()) AS promoted
FROM results"""

HANDOVER_SQL = f"""WITH {_FILE_PREDICTIONS}
SELECT split || '_docs' AS dataset, label, count(*) AS records, sum(length)::BIGINT AS total FROM files GROUP BY ALL
UNION ALL SELECT 'doc_counts', label, 1, doc_count FROM doc_counts
UNION ALL SELECT 'word_counts', label, count(*), sum(word_count)::BIGINT FROM word_counts GROUP BY label
UNION ALL SELECT 'token_totals', label, 1, token_total FROM token_totals
UNION ALL SELECT 'predictions', label, count(*), count(*) FILTER (WHERE predicted = label) FROM best GROUP BY label"""

# --- the arriving feed ------------------------------------------------------------

_FEED = f"""
first_delivery AS (SELECT * FROM inbox_docs
                   QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY received_at) = 1),
msg_words AS ({_text_words("first_delivery", "msg_id", "body")})"""

FEED_PREDICTIONS_SQL = f"""WITH {_SAVED_MODEL},{_cands()},{_FEED},
{_scores("first_delivery", "msg_words", ["msg_id"])},{_best(["msg_id"])}
SELECT f.msg_id, f.channel, f.sent_at, f.received_at, b.predicted, b.score
FROM first_delivery f JOIN best b USING (msg_id)"""

FEED_EVALUATION_REPORT_SQL = f"""WITH {_SAVED_MODEL},{_cands()},{_FEED},
{_scores("first_delivery", "msg_words", ["msg_id"])},{_best(["msg_id"])},
labelled AS (SELECT f.label, b.predicted FROM first_delivery f JOIN best b USING (msg_id)),
{_report("labelled")} SELECT * FROM report"""

def _leads(scores: str, best: str, keys: str) -> str:
    """keys, predicted and margin: how far the best score leads the second."""
    tops = f"SELECT {keys}, list_sort(list(score), 'DESC') AS s FROM {scores} GROUP BY {keys}"
    return f"SELECT {keys}, predicted, round(s[1] - s[2], 6) AS margin FROM {best} JOIN ({tops}) USING ({keys})"


ROUTED_FEED_SQL = f"""WITH {_FILE_MODEL},{_FEED},
vocabulary AS (SELECT count(DISTINCT word) AS v FROM word_counts),
{_cands("t.token_total + (SELECT v FROM vocabulary)")},
{_scores("test", "test_words", ["label", "doc_id"])},{_best(["label", "doc_id"])},
{_scores("first_delivery", "msg_words", ["msg_id"], prefix="msg_")},{_best(["msg_id"], "msg_scores", "msg_best")},
judged AS MATERIALIZED ({_leads("scores", "best", "label, doc_id")}),
shares AS (SELECT a.predicted, a.margin, avg(CASE WHEN b.label = b.predicted THEN 1 ELSE 0 END) AS right_share
           FROM (SELECT DISTINCT predicted, margin FROM judged) a JOIN judged b ON b.predicted = a.predicted AND b.margin >= a.margin
           GROUP BY ALL),
thresholds AS (SELECT predicted, min(margin) AS threshold FROM shares WHERE right_share >= 0.95 GROUP BY predicted)
SELECT msg_id, predicted, margin, threshold, coalesce(margin >= threshold, false) AS automatic
FROM ({_leads("msg_scores", "msg_best", "msg_id")}) LEFT JOIN thresholds USING (predicted)""".replace(
    "scores AS (", "scores AS MATERIALIZED ("  # they are read several times
)

FEED_DAILY_TREND_SQL = f"""
SELECT CAST(sent_at AS DATE) AS day, predicted, count(*) AS messages, count(*) / sum(count(*)) OVER (PARTITION BY CAST(sent_at AS DATE)) AS share
FROM ({FEED_PREDICTIONS_SQL}) GROUP BY day, predicted"""

FEED_CLASS_COUNTS_SQL = f"""WITH {_FEED}
SELECT f.label, count(DISTINCT f.msg_id) AS doc_count, count(w.word) AS token_total, count(DISTINCT w.word) AS distinct_words
FROM first_delivery f LEFT JOIN msg_words w USING (msg_id) WHERE f.label IS NOT NULL GROUP BY f.label"""

FEED_TRAINED_MODEL_SQL = f"""WITH {_FEED},
train AS (SELECT msg_id, label, body FROM first_delivery WHERE label IS NOT NULL),
train_words AS ({_text_words("train", "msg_id, label", "body")}),
{_model("train_words", "train")}
SELECT w.label, w.word, w.word_count, d.doc_count, t.token_total
FROM word_counts w JOIN doc_counts d USING (label) JOIN token_totals t USING (label)"""


def statements() -> dict[str, str]:
    """Query name -> SQL stating its result."""
    return {
        "tokenize_documents": TOKEN_COUNTS_SQL,
        "document_words": DOCUMENT_WORD_COUNTS_SQL,
        "document_lengths": DOCUMENT_LENGTHS_SQL,
        "custom_stop_words": CUSTOM_STOP_LIST_WORD_COUNTS_SQL,
        "split_compound_words": COMPOUND_SPLIT_WORD_COUNTS_SQL,
        "rejected_tokens": REJECTED_TRAINING_TOKENS_SQL,
        "class_doc_counts": CLASS_DOC_COUNTS_SQL,
        "class_word_counts": CLASS_WORD_COUNTS_SQL,
        "class_token_totals": CLASS_TOKEN_TOTALS_SQL,
        "class_priors": CLASS_PRIORS_SQL,
        "word_likelihoods": WORD_LIKELIHOODS_SQL,
        "unseen_likelihoods": UNSEEN_WORD_LIKELIHOODS_SQL,
        "model_summary": MODEL_SUMMARY_SQL,
        "candidate_pairs": HELD_OUT_CANDIDATE_PAIRS_SQL,
        "word_evidence": HELD_OUT_WORD_EVIDENCE_SQL,
        "score_documents": HELD_OUT_SCORES_SQL,
        "best_class": HELD_OUT_LANGUAGE_PREDICTIONS_SQL,
        "top_class_words": TOP_CLASS_WORDS_SQL,
        "misclassified_documents": MISCLASSIFIED_HELD_OUT_SQL,
        "laplace_classify": LAPLACE_LANGUAGE_PREDICTIONS_SQL,
        "classify_class_subset": SUBSET_LANGUAGE_PREDICTIONS_SQL,
        "score_margins": SCORE_MARGINS_SQL,
        "compare_smoothing": SMOOTHING_COMPARISON_SQL,
        "confusion_counts": HELD_OUT_CONFUSION_SQL,
        "confusion_matrix": HELD_OUT_CONFUSION_MATRIX_SQL,
        "class_metrics": HELD_OUT_CLASS_METRICS_SQL,
        "micro_metrics": HELD_OUT_MICRO_METRICS_SQL,
        "macro_metrics": HELD_OUT_MACRO_METRICS_SQL,
        "evaluation_report": HELD_OUT_EVALUATION_REPORT_SQL,
        "quality_classify_evaluate": QUALITY_FLAG_REPORT_SQL,
        "toxic_classify_evaluate": TOXIC_FLAG_REPORT_SQL,
        "lang_corpus_census": LANGUAGE_SPLIT_CENSUS_SQL,
        "quarantine_corpus_entries": QUARANTINED_ENTRIES_SQL,
        "read_corpus_keep_empty": SPLIT_CLASS_COUNTS_WITH_EMPTY_FILES_SQL,
        "corpus_census": FILE_CORPUS_CENSUS_SQL,
        "train_model": FILE_CORPUS_MODEL_SQL,
        "save_and_reload_model": FILE_CORPUS_MODEL_SQL,
        "export_model_sequence": FILE_CORPUS_MODEL_RECORDS_SQL,
        "export_corpus_sequence": FILE_CORPUS_RECORDS_SQL,
        "classify_test_corpus": TEST_CORPUS_PREDICTIONS_SQL,
        "train_and_evaluate": TEST_CORPUS_EVALUATION_REPORT_SQL,
        "train_from_packed_corpus": PACKED_CORPUS_MODEL_SQL,
        "evaluate_on_packed_corpus": PACKED_CORPUS_EVALUATION_REPORT_SQL,
        "read_prediction_runs": PARSED_PREDICTION_RECORDS_SQL,
        "latest_predictions": LATEST_PREDICTIONS_SQL,
        "evaluate_latest_predictions": LATEST_PREDICTIONS_REPORT_SQL,
        "evaluate_prediction_runs": PER_RUN_EVALUATION_REPORT_SQL,
        "read_saved_word_counts": SAVED_WORD_COUNTS_SQL,
        "read_saved_class_counts": SAVED_CLASS_COUNTS_SQL,
        "validate_saved_model": SAVED_MODEL_PROBLEMS_SQL,
        "classify_with_saved_model": SAVED_MODEL_TEST_PREDICTIONS_SQL,
        "update_saved_model": MERGED_SAVED_MODEL_SQL,
        "classify_inbox_stream": FEED_PREDICTIONS_SQL,
        "evaluate_inbox_stream": FEED_EVALUATION_REPORT_SQL,
        "train_inbox_stream": FEED_TRAINED_MODEL_SQL,
        "class_trend_stream": FEED_DAILY_TREND_SQL,
        "compact_feed_counts": FEED_CLASS_COUNTS_SQL,
        "route_inbox": ROUTED_FEED_SQL,
        "cross_validate": CROSS_VALIDATION_SQL,
        "hand_over_sequence_files": HANDOVER_SQL,
        "class_word_drift": WORD_DRIFT_SQL,
        "promote_better_model": MODEL_COMPARISON_SQL,
        "prediction_run_changes": RUN_CHANGES_SQL,
    }
