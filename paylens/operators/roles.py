"""Job titles that name one role: equal but for case, spacing and one misspelt word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.operators.components import connected_components
from paylens.session import ensure_checkpoint_dir

# Words with fewer letters must be equal, which keeps grades such as II and III apart.
MISSPELT_LETTERS = 5


def title_words(title: Column) -> Column:
    """The lower-cased words of a title, separated by white space of any kind."""
    return F.split(F.trim(F.regexp_replace(F.lower(title), r"(?U)\s+", " ")), " ")


def _spellings(word: Column) -> Column:
    """Marks that two words share exactly if they are one edit apart.

    A word without its p-th character is shared by words that differ in that
    character only (``other``), and equals the whole of a word that lacks it
    (``drop``).  A word with two neighbours put in order is shared by those
    that have them swapped (``swap``).
    """
    n = F.length(word)

    def cut(p: Column) -> Column:
        return F.concat(F.substring(word, F.lit(1), p - 1), F.substring(word, p + 1, n))

    def ordered(p: Column) -> Column:
        one, two = F.substring(word, p, F.lit(1)), F.substring(word, p + 1, F.lit(1))
        return F.concat(F.substring(word, F.lit(1), p - 1), F.least(one, two), F.greatest(one, two), F.substring(word, p + 2, n))

    def mark(kind: str, place: Column, text: Column, whole: bool = False) -> Column:
        return F.struct(F.lit(kind).alias("kind"), place.cast("int").alias("place"), text.alias("text"), F.lit(whole).alias("whole"))

    places = F.sequence(F.lit(1), n)
    return F.concat(
        F.array(mark("drop", F.lit(0), word, True)),
        F.transform(places, lambda p: mark("drop", F.lit(0), cut(p))),
        F.transform(places, lambda p: mark("other", p, cut(p))),
        F.transform(F.sequence(F.lit(1), n - 1), lambda p: mark("swap", p, ordered(p))),
    )


def misspelling_links(forms: DataFrame) -> DataFrame:
    """Links between values of ``form`` that differ by one edit in one long word.

    ``form`` holds words joined by single spaces.  Forms meet under a digest of
    their other words and a mark of the misspelt one.  All that meet there are
    one edit apart, so each is linked with one of them instead of with all, and
    no pair has to be compared.  A group has at most one form for each
    character that could stand at one place.
    """
    words = forms.select("form", F.split("form", " ").alias("words")).select("form", "words", F.posexplode("words").alias("at", "word"))
    words = words.where(F.length(F.regexp_replace("word", r"[^\p{L}]", "")) >= MISSPELT_LETTERS)
    before = F.array_join(F.slice("words", F.lit(1), F.col("at")), " ")
    after = F.array_join(F.slice("words", F.col("at") + 2, F.size("words")), " ")
    marks = words.select("form", before.alias("before"), after.alias("after"), F.explode(_spellings(F.col("word"))).alias("m"))
    # Words hold no white space, so a tab keeps the parts apart.
    key = F.unhex(F.md5(F.concat_ws("\t", "m.kind", "m.place", "before", "m.text", "after").cast("binary")))
    group = Window.partitionBy("key")
    centre = F.when(F.col("kind") == "drop", F.max(F.when(F.col("whole"), F.col("form"))).over(group)).otherwise(F.min("form").over(group))
    marks = marks.select("form", "m.kind", "m.whole", key.alias("key"))
    return marks.select("form", centre.alias("centre")).where("form != centre").distinct()


def title_roles(df: DataFrame, title: str = "job_title") -> DataFrame:
    """Each distinct non-NULL title with its ``records`` and the ``role`` it names.

    Titles are one role if their words are equal, or linked, directly or through
    other titles, by one edit in one word of at least five letters.  The role is
    called by its title with the most records, the first of equals.
    """
    titles = df.where(F.col(title).isNotNull()).groupBy(F.col(title).alias("job_title")).agg(F.count(F.lit(1)).alias("records"))
    # Stored, as the records would otherwise be read again for the links and for the result.
    ensure_checkpoint_dir(df.sparkSession)
    titles = titles.withColumn("form", F.array_join(title_words(F.col("job_title")), " ")).checkpoint()
    components = connected_components(misspelling_links(titles.select("form").distinct()))
    titles = titles.join(components, titles["form"] == components["node"], "left")
    titles = titles.select("job_title", "records", F.coalesce("component", "form").alias("of"))
    names = titles.groupBy("of").agg(F.min(F.struct(-F.col("records"), F.col("job_title"))).alias("best"))
    return titles.join(names, "of").select("job_title", F.col("best.job_title").alias("role"), "records")
