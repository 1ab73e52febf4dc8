"""Learning over the entity table with Spark MLlib.

Both models read one feature row per entity built from the gold
statistics: loose category group (one-hot), power and gadget counts, and
for the tier model hashed character n-grams of the name. Training and
scoring are distributed MLlib stages; nothing is collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    NGram,
    OneHotEncoder,
    RegexTokenizer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import accent_case_key, group_key


def kit_features(stats: DataFrame) -> DataFrame:
    """Entity statistics plus loose tier and category keys and a folded name."""
    return stats.select(
        "*",
        F.coalesce(group_key(F.col("category")), F.lit("<null>")).alias("_cat"),
        group_key(F.col("tier")).alias("_tier"),
        accent_case_key(F.col("name")).alias("_name"),
    )


def impute_tier(stats: DataFrame, seed: int = 7, name_features: int = 256) -> DataFrame:
    """Predict a tier for entities whose tier is NULL, trained on the others.

    Returns id, name, category, power_count, gadget_count, predicted_tier (the
    smallest raw spelling of the predicted tier group) and confidence (the
    predicted class probability).
    """
    df = kit_features(stats)
    train = df.where(F.col("_tier").isNotNull())
    labels = train.groupBy("_tier").agg(F.min("tier").alias("predicted_tier"))
    label_ix = StringIndexer(inputCol="_tier", outputCol="label").fit(train)
    stages = [
        StringIndexer(inputCol="_cat", outputCol="_cat_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_cat_ix"], outputCols=["_cat_vec"], handleInvalid="keep"),
        RegexTokenizer(inputCol="_name", outputCol="_chars", pattern="", gaps=True, minTokenLength=1),
        NGram(n=2, inputCol="_chars", outputCol="_bigrams"),
        HashingTF(inputCol="_bigrams", outputCol="_name_vec", numFeatures=name_features),
        VectorAssembler(inputCols=["_cat_vec", "power_count", "gadget_count", "_name_vec"], outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01, family="multinomial"),
    ]
    model = Pipeline(stages=stages).fit(label_ix.transform(train))
    to_label = IndexToString(inputCol="prediction", outputCol="_pred_key", labels=label_ix.labels)
    scored = to_label.transform(model.transform(df.where(F.col("_tier").isNull())))
    out = scored.select(
        "id", "name", "category", "power_count", "gadget_count", "_pred_key",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )
    return out.join(labels.withColumnRenamed("_tier", "_pred_key"), "_pred_key").select(
        "id", "name", "category", "power_count", "gadget_count", "predicted_tier", "confidence"
    )


def cluster_kits(stats: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Assign every entity to one of ``k`` kit clusters (k-means on scaled features).

    Returns id, name, tier, category, power_count, gadget_count, cluster and
    cluster_size.
    """
    df = kit_features(stats).withColumn("_tier_f", F.coalesce("_tier", F.lit("<null>")))
    stages = [
        StringIndexer(inputCol="_cat", outputCol="_cat_ix", handleInvalid="keep"),
        StringIndexer(inputCol="_tier_f", outputCol="_tier_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_cat_ix", "_tier_ix"], outputCols=["_cat_vec", "_tier_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["power_count", "gadget_count"], outputCol="_counts"),
        StandardScaler(inputCol="_counts", outputCol="_counts_z", withMean=True, withStd=True),
        VectorAssembler(inputCols=["_counts_z", "_cat_vec", "_tier_vec"], outputCol="features"),
        KMeans(k=k, seed=seed, predictionCol="cluster"),
    ]
    model = Pipeline(stages=stages).fit(df)
    assigned = model.transform(df).select(
        "id", "name", "tier", "category", "power_count", "gadget_count", F.col("cluster").cast("int")
    )
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return assigned.join(sizes, "cluster").select(
        "id", "name", "tier", "category", "power_count", "gadget_count", "cluster", "cluster_size"
    )
