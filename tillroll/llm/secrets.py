"""Secret scanning with a random forest that sorts out false findings.

Candidates are long unbroken runs of letters, digits and key characters, and shorter
ones that are assigned to a name such as password. Each is
described by its length, how its characters follow each other, how much of it
dictionary words cover, whether it looks like a path, and the words around it.
A random forest trained on labelled findings gives the probability that a
candidate is a secret.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import materialise

# Labelled findings that a forest is trained on, at most.
TRAINING_FINDINGS = 20_000
REPORT_FROM = 0.5

_KEY = r"A-Za-z0-9+/_.\-"
_SECRET_NAME = r"(?i:secret|token|passw|pwd|api.?key|access.?key|private|auth|credential|bearer)"
# Equal signs belong to a candidate only as padding at its end; a run that something is assigned to is a name.
_CANDIDATE = (
    rf"(?<![{_KEY}])(?:[{_KEY}]{{16,}}+|(?<=[=:][\s\"']{{0,3}})(?<={_SECRET_NAME}\w{{0,12}}[\"']?\s{{0,2}}[=:]\s{{0,2}}[\"']?)[{_KEY}]{{8,}}+)"
    rf"(?:={{1,2}}(?![{_KEY}=\"']))?+(?![\"']?\s{{0,2}}[=:]\s{{0,2}}[{_KEY}\"'])"
)
_CONTEXT = 40  # characters before a candidate that its neighbouring words are taken from
_NAMED = _SECRET_NAME
_WORDS = r"(?i)(the|and|ing|tion|ment|that|with|for|ent|est|test|example|sample|demo|http|www|html|index|user|data|file|name|page)"

FEATURES = [
    "length", "digits", "uppers", "switches", "hex_only", "digits_only", "distinct", "covered", "path", "named_before", "assigned",
]


def findings(documents: DataFrame) -> DataFrame:
    """(doc_id, finding, candidate, before) for every candidate in the whole texts.

    ``before`` is the text right before it. NULL and empty texts have no findings.
    A candidate that occurs twice in a text is listed twice.
    """
    pattern = F.lit(_CANDIDATE)
    # The text between candidates: its i-th part ends where the i-th candidate begins.
    parts = F.arrays_zip(F.regexp_extract_all("text", pattern, F.lit(0)).alias("candidate"), F.split("text", _CANDIDATE).alias("before"))
    found = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(parts).alias("finding", "part"))
    found = found.select("doc_id", "finding", "part.candidate", F.right("part.before", F.lit(_CONTEXT)).alias("before"))
    return found.where("candidate is not null")


def _share(text: str, pattern: str) -> Column:
    return 1 - F.length(F.regexp_replace(text, pattern, "")) / F.length(text)


def with_features(found: DataFrame) -> DataFrame:
    flag = lambda c: c.cast("double")
    c = F.col("candidate")
    columns = {
        "length": F.length(c).cast("double"),
        "digits": _share("candidate", r"\d"),
        "uppers": _share("candidate", "[A-Z]"),
        "switches": F.regexp_count(c, F.lit(r"\d(?=\D)|\D(?=\d)|[a-z](?=[A-Z])|[A-Z](?=[a-z])")) / F.length(c),
        "hex_only": flag(c.rlike(r"^([0-9a-f]+|[0-9A-F]+)$")),
        "digits_only": flag(c.rlike(r"^[\d.\-]+$")),
        "distinct": F.size(F.array_distinct(F.split(c, ""))).cast("double"),
        "covered": _share("candidate", _WORDS),
        "path": flag(c.rlike(r"[./][A-Za-z_\-]{2,}[./]|^/|\.\w{2,4}$")),
        "named_before": flag(F.col("before").rlike(_NAMED)),
        "assigned": flag(F.col("before").rlike(r"[=:]\s*[\"']?$")),
    }
    return found.withColumns(columns)


def _vectors(found: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(found))


def train(labelled: DataFrame, trees: int = 20, depth: int = 6, most: int = TRAINING_FINDINGS) -> RandomForestClassificationModel | None:
    """Fit a forest on findings with a 0/1 column ``secret``, at most ``most`` of each kind.

    Returns None if there is no labelled finding at all.
    """
    order = F.xxhash64("candidate", "before")
    sides = [labelled.where(F.col("secret") == side).orderBy(order, "doc_id", "finding").limit(most) for side in (0, 1)]
    rows = _vectors(sides[0].union(sides[1])).withColumn("label", F.col("secret").cast("double"))
    rows = materialise(rows.select("features", "label"), "labelled_findings")
    if rows.isEmpty():
        return None
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1, featureSubsetStrategy="sqrt")
    return forest.fit(rows)


def secret_findings(found: DataFrame, forest: RandomForestClassificationModel | None) -> DataFrame:
    """Add ``probability`` that a finding is a secret; callers report from :data:`REPORT_FROM` on.

    Without a forest nothing is known, and every probability is 0.5.
    """
    if forest is None:
        return found.withColumn("probability", F.lit(0.5))
    scored = forest.transform(_vectors(found))
    return scored.select(*found.columns, vector_to_array("probability")[1].alias("probability"))
