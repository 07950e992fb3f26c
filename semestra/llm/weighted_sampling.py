"""Document signatures by consistent weighted sampling (Ioffe, 2010), in built-in functions only.

For each sample, every term draws r and c from Gamma(2, 1) and b from Uniform(0, 1), seeded by the
term alone. A term of weight w has the level t = floor(ln w / r + b) and the key
c / exp(r (t - b + 1)), and the sample is the term and level of the least key. Two documents agree
in a sample with exactly their generalised Jaccard similarity: the sum of the smaller weights of all
terms over the sum of the greater.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    floor,
    get,
    greatest,
    inline_outer,
    lit,
    log,
    lower,
    min_by,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

NUM_SAMPLES = 48

# The least key is exponential with the total weight as its rate. So a key above this number over
# the total weight wins with a chance of 4e-18, far below that of two samples' hashes colliding.
_PRUNING_THRESHOLD = 40.0


def compute_signatures(
    documents: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = NUM_SAMPLES
) -> DataFrame:
    """The ``keys`` and the ``signature`` of each different text under them; repeats give one row.

    Terms are the lower-cased pieces between white space, and one that occurs n times weighs
    1 + ln n. A null or blank text has the empty term, so such texts equal each other.
    """
    terms = _compute_term_weights(
        documents.select(*keys, "text", xxhash64("text").alias("text_hash"))
    )
    return compute_weighted_signatures(terms, [*keys, "text_hash"], samples).drop(
        "text_hash"
    )


def compute_weighted_signatures(
    terms: DataFrame, keys: Sequence[str], samples: int = NUM_SAMPLES
) -> DataFrame:
    """The ``signature`` of each group of rows with a ``term`` and its positive ``weight``.

    Only a group's winners are shuffled, and nothing if the rows are partitioned by a key. A column
    ``least_total``, which the group's weights add up to at least, saves most of the work.

    From uniform u, v, x and y, take r = -ln(u v), b = -ln(u) / r and c = -ln(x y). The key is then
    c v (u v)^t, and t is 0 whenever 1 <= w < 1 / v. Since c > 1 - x y and (u v)^t >= u / w, most
    draws are seen to be hopeless without any logarithm.
    """
    weight, draw, u, v, xy, level = map(
        col, ("weight", "draw", "u", "v", "xy", "level")
    )
    total = col("least_total") if "least_total" in terms.columns else weight
    is_lowest = (weight >= 1) & (weight * v < 1)
    any_level = floor(log(u / weight) / log(u * v))
    least_key = (1 - xy) * v * when(is_lowest, 1.0).otherwise(u / weight)
    key = -log(xy) * v * when(level == 0, 1.0).otherwise(F.pow(u * v, level))
    winners = (
        terms.select(
            *keys, weight, xxhash64("term").alias("seed"), total.alias("total")
        )
        .withColumn("sample", explode(sequence(lit(1), lit(samples))))
        .withColumn("draw", xxhash64(col("seed").bitwiseXOR(col("sample"))))
        .withColumn("v", _bits_to_uniform(draw, 0, 30))
        .withColumn(
            "xy", _bits_to_uniform(draw, 30, 17) * _bits_to_uniform(draw, 47, 17)
        )
        .withColumn("u", _bits_to_uniform(xxhash64(draw), 0, 32))
        .filter(least_key * col("total") < _PRUNING_THRESHOLD)
        .withColumn("level", when(is_lowest, 0).otherwise(any_level))
        .groupBy(*keys, "sample")
        .agg(min_by(F.hash("seed", level), key).alias("winner"))
    )
    in_order = sort_array(collect_list(struct("sample", "winner")))
    return winners.groupBy(*keys).agg(in_order["winner"].alias("signature"))


def estimate_similarity(one: Column | str, other: Column | str) -> Column:
    """The share of samples in which two signatures agree, which estimates their similarity."""
    agreements = zip_with(one, other, lambda a, b: a == b)
    return size(array_remove(agreements, False)) / size(one)


def signature_to_hex(signature: Column | str) -> Column:
    """A signature as text, eight lower-case hex digits to the sample."""
    digits = transform(
        signature, lambda sample: substring(F.hex(sample + 2**33), -8, 8)
    )
    return lower(concat_ws("", digits))


def _compute_term_weights(documents: DataFrame) -> DataFrame:
    """Count terms within each row, as runs of their sorted hashes, so that none is shuffled."""
    words = array_remove(split(lower(coalesce("text", lit(""))), r"\s"), "")
    hashes, ends = col("hashes"), col("ends")

    def ends_run(place: Column) -> Column:
        return coalesce(get(hashes, place) != get(hashes, place - 1), lit(True))

    def run(end: Column, number: Column) -> Column:
        count = end - coalesce(get(ends, number - 1), lit(0))
        return struct(get(hashes, end - 1).alias("term"), count.alias("count"))

    places = sequence(lit(1), greatest(size(hashes), lit(1)))
    return (
        documents.withColumn(
            "hashes", sort_array(transform(words, lambda w: xxhash64(w)))
        )
        .withColumn("ends", F.filter(places, ends_run))
        # A plain inline would imply a filter, in which the sort would be repeated for every place.
        .select(
            "*", size(ends).alias("least_total"), inline_outer(transform(ends, run))
        )
        .withColumn("weight", when(col("count") > 1, 1 + log("count")).otherwise(1.0))
    )


def _bits_to_uniform(draw: Column, first_bit: int, bits: int) -> Column:
    return (
        shiftrightunsigned(draw, first_bit).bitwiseAND(2**bits - 1) + 0.5
    ) * 2.0**-bits
