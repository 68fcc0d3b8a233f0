"""Benchmark questions in documents, also when their numbers, names or units were changed.

Texts become templates: every number, name and unit turns into a placeholder of its type, and a name may have any
number of capitalised words.  Windows of template words are joined by hash, and so are windows of the words themselves
in lower case.  Each meeting place of a document and a question is then compared word by word: a long run of equal
template words is a leak if each value in it was changed to one other value throughout, or if the run is word for word
the same.  What stands outside the run doesn't count.  Everything runs as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 7  # template words hashed together
FORMS = ("template", "lower")
SLOTS = ("#", "@", "%")
RUN = 12  # equal words in a row that make a leak
STRIDE = RUN - WINDOW + 1  # every run that long holds a whole window at a multiple of this
UNITS = (
    "kg g mg lb lbs oz km m cm mm mi mile miles ft feet inch inches l ml litre litres liter liters gallons "
    "s sec second seconds min minute minutes h hour hours day days week weeks month months year years "
    "percent dollar dollars euro euros cent cents pounds degrees celsius fahrenheit mph kmh watts volts"
).split()
# The most windows of questions that are sent to every task (16 bytes each); more are joined by a shuffle.
BROADCAST_WINDOWS = 2_000_000


def plain_words(text: Column) -> Column:
    """Words parted by single spaces, without marks; the digits of one number stay one word."""
    whole = F.regexp_replace(text, r"[.,:](?<=\d.)(?=\d)", "")
    return F.trim(F.regexp_replace(whole, r"[^\p{L}\p{N}]+", " "))


def template(plain: Column) -> Column:
    """Placeholders for numbers, capitalised words and units, in the place of the words they stand for."""
    out = F.concat(F.lit(" "), plain, F.lit(" "))
    for pattern, mark in ((r" \p{N}[^ ]*", " #"), (r" \p{Lu}[^ ]*", " @"), (rf" (?:{'|'.join(UNITS)})(?= )", " %")):
        out = F.regexp_replace(out, pattern, mark)
    return F.trim(out)


def windows(name: str, stride: int) -> Column:
    """Windows of both the template and the words in lower case, so that neither names nor case hide a question."""
    return F.concat(*(F.coalesce(hashed_windows(F.col(f"{name}.{form}"), stride, form), F.array()) for form in FORMS))


def word_forms(rows: DataFrame, name: str) -> DataFrame:
    """Each text as a struct of arrays; null texts go.

    ``values`` and ``template`` hold its words, each name as one, and their placeholders; ``lower`` all words by
    themselves in lower case.
    """
    plain = rows.where("text is not null").withColumn("plain", plain_words(F.col("text"))).drop("text")
    named = plain.withColumn("named", F.regexp_replace("plain", r"(?<![^ ])(\p{Lu}[^ ]*) (?=\p{Lu})", "$1_"))
    forms = {"values": F.col("named"), "template": template(F.col("named")), "lower": F.lower("plain")}
    return named.withColumn(name, F.struct(*(F.split(c, " ").alias(n) for n, c in forms.items()))).drop("plain", "named")


def hashed_windows(words: Column, stride: int, form: str) -> Column:
    """Position, hash and form of the windows that start at multiples of ``stride``; null in shorter texts."""
    first = F.sequence(F.lit(0), F.size(words) - WINDOW, F.lit(stride))
    hashed = F.transform(first, lambda k: F.struct(
        k.alias("at"), F.xxhash64(F.slice(words, k + 1, WINDOW)).alias("hash"), F.lit(form == FORMS[0]).alias("by_template"),
    ))
    return F.when(F.size(words) >= WINDOW, hashed)


def long_runs(aligned: Column, field: str) -> Column:
    """The parts of an array of structs, each 12 or longer, in which the boolean ``field`` is true throughout."""
    breaks = F.transform(F.filter(aligned, lambda a: ~a[field]), lambda a: a["at"])
    breaks = F.concat(F.array(F.lit(-1)), breaks, F.array(F.size(aligned)))
    gaps = F.zip_with(breaks, F.slice(breaks, 2, F.size(breaks)), lambda a, b: F.struct((a + 2).alias("start"), (b - a - 1).alias("n")))
    return F.transform(F.filter(gaps, lambda g: g["n"] >= RUN), lambda g: F.slice(aligned, g["start"], g["n"]))


def leaked_questions(texts: DataFrame, questions: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``n_words`` and ``n_changed`` for each document and question that it holds.

    ``texts`` has ``doc_id`` and ``text``, ``questions`` ``item_id`` and ``text``.  ``n_words`` is the longest run
    that makes a leak, ``n_changed`` the number of placeholders in it whose value differs.  Questions of fewer than
    12 words are too short to tell from chance and match nothing, and so do null and empty texts and null ids.
    Repeated rows count once.
    """
    asked = word_forms(questions.where("item_id is not null").select("item_id", "text").distinct(), "question")
    asked = asked.where(F.size("question.lower") >= RUN)
    # Placeholders alone would meet every table of numbers, and no run may consist of them.
    telling = F.exists(F.slice("question.template", F.col("at") + 1, WINDOW), lambda w: ~w.isin(*SLOTS))
    keys = asked.select("item_id", "question", F.inline(windows("question", 1))).where(~F.col("by_template") | telling)
    keys = keys.select("item_id", F.col("at").alias("question_at"), "hash", "by_template")
    keys = F.broadcast(keys) if keys.count() <= BROADCAST_WINDOWS else keys

    texts = texts.where("doc_id is not null").select("doc_id", "text")
    met = word_forms(texts, "document").select("doc_id", F.inline(windows("document", STRIDE))).join(keys, ["hash", "by_template"])
    place = F.struct("item_id", "by_template", (F.col("at") - F.col("question_at")).alias("shift"))
    places = met.groupBy("doc_id").agg(F.collect_set(place).alias("places"))

    # Whole texts are joined, and cut into words again, only where something was met, and once for all such places.
    cut = word_forms(places.join(texts, "doc_id"), "document")
    pairs = cut.select("doc_id", "document", F.inline("places")).join(asked, "item_id")

    def form(name: str, words: str) -> Column:
        return F.when(F.col("by_template"), F.col(f"{name}.{words}")).otherwise(F.col(f"{name}.lower"))

    forms = {f"{short}_{words}": form(name, words) for short, name in (("q", "question"), ("d", "document")) for words in ("values", "template")}
    pairs = pairs.select("doc_id", "item_id", "by_template", "shift", *(c.alias(n) for n, c in forms.items()))
    spot = F.sequence(F.greatest(F.lit(1), 1 - F.col("shift")), F.least(F.size("q_values"), F.size("d_values") - F.col("shift")))

    def there(words: str, k: Column) -> Column:
        return F.element_at(words, (k + F.col("shift")).cast("int"))

    aligned = F.transform(
        spot,
        lambda k, at: F.struct(
            at.alias("at"),
            F.element_at("q_values", k).alias("asked"),
            there("d_values", k).alias("found"),
            (F.col("by_template") & F.element_at("q_template", k).isin(*SLOTS)).alias("slot"),
            (F.element_at("q_template", k) == there("d_template", k)).alias("alike"),
        ),
    )
    pairs = pairs.select("doc_id", "item_id", aligned.alias("aligned"))
    runs = long_runs(F.col("aligned"), "alike")
    slots = F.filter("run", lambda a: a["slot"])
    # A name counts by its last word: a sentence may put a capitalised word before it.
    last = {side: lambda a, side=side: F.substring_index(a[side], "_", -1) for side in ("asked", "found")}
    values = F.array_distinct(F.transform(slots, lambda a: F.struct(last["asked"](a), last["found"](a))))
    # Two values may become one, but one value never two.
    one_each = F.size(values) == F.size(F.array_distinct(F.transform(slots, lambda a: last["asked"](a))))
    changed = F.size(F.filter(slots, lambda a: F.lower(a["asked"]) != F.lower(a["found"])))
    same = F.forall("run", lambda a: F.lower(a["asked"]) == F.lower(a["found"]))
    leaks = pairs.select("doc_id", "item_id", F.explode(runs).alias("run")).where(same | one_each & (2 * F.size(slots) <= F.size("run")))
    found = F.struct(F.size("run").alias("n_words"), (-changed).alias("kept"))
    best = leaks.groupBy("doc_id", "item_id").agg(F.max(found).alias("best"))
    return best.select("doc_id", "item_id", "best.n_words", (-F.col("best.kept")).alias("n_changed"))
