"""Post sentiment scoring with the full VADER rule set (Hutto and Gilbert, ICWSM 2014).

The rules are driven by a lookup table of ``token``, ``kind`` and ``weight``, where a token is up to three lowercase
words. The caller's lexicon takes precedence, and ``rule_entries.tsv`` supplies any missing entries. The kinds are
``valence``, ``idiom``, ``booster``, ``negator``, ``close_negator``, ``contrast`` and ``neutral``.
"""

from collections.abc import Sequence
from functools import reduce
from importlib.resources import files
from operator import add, mul

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.text import WORD_CHARACTERS, post_text
from tickloom.operators.sentiment import Scorer, compound_score, score_sentiment
from tickloom.workspace import broadcast_if_small

# Published VADER rule weights.
CAPITALS_EMPHASIS = 0.733
BOOSTER_DAMPING = (1.0, 0.95, 0.9)
BEFORE_CONTRAST, AFTER_CONTRAST = 0.5, 1.5
EXCLAMATION_EMPHASIS, MOST_EXCLAMATIONS = 0.292, 4
QUESTION_EMPHASIS = 0.18
MOST_QUESTIONS = 3
MANY_QUESTIONS_EMPHASIS = 0.96

_PHRASE_LENGTHS = (3, 2)

# A token is a word with an optional n't suffix, an emoticon that does not start a URL or number, or a single emoji.
_WORD_PATTERN = rf"[{WORD_CHARACTERS}]+(?:(?<=[nN])['’][tT]\b)?"
_EMOTICON_PATTERN = rf"(?:[:;=][-']?[()DdPp/|]|</?3)(?![{WORD_CHARACTERS}/%]|[.,]\d)"
_TOKEN_PATTERN = rf"{_WORD_PATTERN}|{_EMOTICON_PATTERN}|\p{{So}}"


def full_rule_sentiment(
    posts: DataFrame, lexicon: DataFrame, keep: Sequence[str] = ("post_id",)
) -> DataFrame:
    """Score each post from -1 to 1, adjusting each word for its context. The output schema matches the plain scorer.

    - An all-caps word or booster gets extra weight, unless the whole post is in all caps.
    - Boosters and negators, including contractions like *isn't*, apply to the next three words; boosters decay with
      distance. *Least* negates only the next word.
    - A phrase match overrides its individual words, so idioms have their own valence, *never so* is a booster and
      *at least* is neutral. Emoji and emoticons count as words.
    - Valences are multiplied by 0.5 before the first contrast word and by 1.5 after it.
    - Exclamation marks, and two or more question marks, increase the magnitude of the post's score.
    """
    post_window = Window.partitionBy("post")
    token_window = post_window.orderBy("index")
    entries = _match_lexicon_entries(
        _tokenize(posts, keep), _complete(lexicon), token_window
    )
    contrast_index = F.min(F.when(F.col("kind") == "contrast", F.col("index"))).over(
        post_window
    )
    contrast_factor = (
        F.when(F.col("index") < contrast_index, BEFORE_CONTRAST)
        .when(F.col("index") > contrast_index, AFTER_CONTRAST)
        .otherwise(1.0)
    )
    valence_sum = F.coalesce(F.sum("valence"), F.lit(0.0))
    return (
        entries.withColumn(
            "valence", _valence_in_context(token_window) * contrast_factor
        )
        .groupBy("post", "emphasis")
        .agg(
            F.count("valence").alias("matched"),
            compound_score(
                valence_sum + F.signum(valence_sum) * F.col("emphasis")
            ).alias("sentiment"),
        )
        .select("post.*", "matched", "sentiment")
    )


SCORERS: dict[str, Scorer] = {"plain": score_sentiment, "full": full_rule_sentiment}


def _complete(lexicon: DataFrame) -> DataFrame:
    """Merge the lexicon with the bundled entries into a lookup table from ``token`` to ``entry``.

    ``entry`` is null for words that only occur inside phrases.
    """
    lines = (
        files(__package__)
        .joinpath("rule_entries.tsv")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    tokens, kinds, weights = zip(
        *[line.split("\t") for line in lines if not line.startswith("# ")]
    )
    bundled = pa.table(
        {
            "token": tokens,
            "kind": kinds,
            "weight": [float(weight) for weight in weights],
        }
    )
    missing_entries = lexicon.sparkSession.createDataFrame(bundled).join(
        lexicon, "token", "left_anti"
    )
    entries = lexicon.select(*bundled.column_names).unionByName(missing_entries)
    words = F.split("token", " ")
    token_entries = entries.select(
        "token", F.struct("kind", "weight", F.size(words).alias("words")).alias("entry")
    )
    phrase_words = entries.where(F.size(words) > 1).select(
        F.explode(words).alias("token")
    )
    lookup = (
        token_entries.unionByName(phrase_words, allowMissingColumns=True)
        .groupBy("token")
        .agg(F.max("entry").alias("entry"))
    )
    return broadcast_if_small(lookup)


def _tokenize(posts: DataFrame, keep: Sequence[str]) -> DataFrame:
    text = post_text()
    exclamation_count, question_count = (
        F.regexp_count(text, F.lit(f"[{mark}]")) for mark in "!?"
    )
    question_emphasis = (
        F.when(question_count <= 1, 0.0)
        .when(question_count <= MOST_QUESTIONS, question_count * QUESTION_EMPHASIS)
        .otherwise(MANY_QUESTIONS_EMPHASIS)
    )
    emphasis = (
        F.least(exclamation_count, F.lit(MOST_EXCLAMATIONS)) * EXCLAMATION_EMPHASIS
        + question_emphasis
    )
    tokenized = posts.select(
        F.struct(*keep).alias("post"),
        emphasis.alias("emphasis"),
        text.rlike(r"\p{Ll}").alias("has_lower_case"),
        F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0).alias("words"),
    )
    return tokenized.select(
        "*", F.posexplode_outer("words").alias("index", "word")
    ).drop("words")


def _match_lexicon_entries(
    tokens: DataFrame, lookup: DataFrame, window: WindowSpec
) -> DataFrame:
    """Match words and phrases against the lexicon, indexing each match by its first word.

    Each post's first token is always retained so that posts without matches still produce a row.
    """
    is_contraction = F.col("word").contains("'") | F.col("word").contains("’")
    token = F.when(is_contraction & F.lower("word").endswith("t"), "n't").otherwise(
        F.lower("word")
    )
    tokens = (
        tokens.withColumn("token", token)
        .join(lookup.withColumn("is_known", F.lit(True)), "token", "left")
        .where(F.col("is_known") | (F.coalesce("index", F.lit(0)) == 0))
    )
    phrases = {
        f"phrase_{length}": F.when(
            F.lead("index", length - 1).over(window) == F.col("index") + length - 1,
            F.concat_ws(
                " ",
                "token",
                *[F.lead("token", offset).over(window) for offset in range(1, length)],
            ),
        )
        for length in _PHRASE_LENGTHS
    }
    tokens = tokens.withColumns(phrases)
    for phrase in phrases:
        tokens = tokens.join(lookup.toDF(phrase, f"{phrase}_entry"), phrase, "left")
    longest_match = F.coalesce(*[f"{phrase}_entry" for phrase in phrases], "entry")
    is_all_caps = F.col("word").rlike(r"\A\p{Lu}\P{Ll}*\z") & F.col("has_lower_case")
    matches = tokens.select(
        "post",
        "emphasis",
        "index",
        longest_match.alias("entry"),
        is_all_caps.alias("is_shouted"),
    )
    matches = matches.select("*", "entry.*").withColumn(
        "end", F.col("index") + F.col("words")
    )
    prev_match_end = F.max("end").over(window.rowsBetween(1 - max(_PHRASE_LENGTHS), -1))
    return matches.withColumn(
        "is_free", F.coalesce(F.col("index") >= prev_match_end, F.lit(True))
    ).where("is_free")


def _valence_in_context(window: WindowSpec) -> Column:
    """Return an entry's valence, adjusted for capitalization and for preceding boosters and negators."""
    base_valence = F.when(F.col("kind").isin("valence", "idiom"), F.col("weight"))
    emphasis = F.signum(base_valence) * CAPITALS_EMPHASIS
    boosts, caps_boosts, negations = [], [], []
    for offset in range(1, len(BOOSTER_DAMPING) + 1):
        end, kind, weight, is_all_caps = (
            F.lag(n, offset).over(window)
            for n in ("end", "kind", "weight", "is_shouted")
        )
        words_between = F.col("index") - end
        damping = F.get(F.lit(list(BOOSTER_DAMPING)), words_between)
        booster_scale = F.coalesce(F.when(kind == "booster", damping), F.lit(0.0))
        is_negated = ((kind == "negator") & damping.isNotNull()) | (
            (kind == "close_negator") & (words_between == 0)
        )
        boosts.append(1 + F.coalesce(weight * booster_scale, F.lit(0.0)))
        caps_boosts.append(F.when(is_all_caps, booster_scale).otherwise(0.0))
        negations.append(F.when(is_negated, weight).otherwise(1.0))
    emphasized = base_valence + F.when(F.col("is_shouted"), emphasis).otherwise(0.0)
    return (
        emphasized * reduce(mul, boosts) + emphasis * reduce(add, caps_boosts)
    ) * reduce(mul, negations)
