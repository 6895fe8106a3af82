"""Face emotion analyses: decode labelled image files, crop to detected faces, train a
softmax classifier with class weights, score held-out crops, evaluate on a per-class
sample and explain predictions by masking image segments.

Labels come from the class folder (``.../<split>/<label>/<file>``). The classifier is
a saved MLlib pipeline: 5x5 average pooling of the 75x75 RGB crop to 225 gray features
(native SQL), then multinomial logistic regression, the softmax output layer of a
neural classifier, weighted by balanced class weights.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import format_percent
from quarry.operators import images, metrics
from quarry.operators.features import class_weights, label_index
from quarry.operators.models import score_batches
from quarry.operators.network import train_network
from quarry.operators.ordering import best_per_group
from quarry.operators.relational import computed_once
from quarry.operators.sampling import sample_per_group
from quarry.session import checkpoint_dir, ship_package
from quarry.sources.sinks import path_exists, scoped_name, table_location, write_table
from quarry.sources.tables import read_table

SIZE = 75
BLOCK = 5
POOLED = (SIZE // BLOCK) ** 2
SEED = 42
PROB_FLOOR = 1e-7
MODEL_NAME = "emotion_classifier"
TASK_FILES = 500  # picture files that one task decodes, about


def picture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded files, dealt to tasks by their number however the table is stored.

    One stored block may hold thousands of them, since they are small, but decoding takes long.
    """
    files = read_table(spark, data_dir, "image_files")
    tasks = -(-files.count() // TASK_FILES)
    return files.repartition(tasks, "path") if tasks > 1 else files


def decoded_with_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return images.decode_images(picture_files(spark, data_dir))


def face_images_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded image rows; undecodable files are skipped and counted in a side table."""
    rows = decoded_with_errors(spark, data_dir).checkpoint(eager=True)
    write_table(rows.where(F.col("error").isNotNull()).groupBy("error")
                .agg(F.count(F.lit(1)).alias("n_files")), scoped_name("face_images_skipped", data_dir))
    return rows.where(F.col("error").isNull()).drop("error")


def repeated_pictures(decoded: DataFrame) -> DataFrame:
    """Pictures held by several files: which files, whether in training and test data, and under which labels.

    Pictures are told apart by size and a digest of their pixels, so pixels aren't shuffled.
    """
    digest = F.sha2(F.array_join(F.col("pixels").cast("array<int>").cast("array<string>"), ","), 256)
    held = decoded.groupBy("height", "width", "channels", digest.alias("digest")).agg(
        F.sort_array(F.collect_set("path")).alias("paths"), F.sort_array(F.collect_set("label")).alias("labels"),
        F.collect_set("split").alias("splits")).where(F.size("paths") > 1)
    return held.select(F.col("paths")[0].alias("first_path"), "paths", F.size("paths").cast("long").alias("n_files"), "labels",
                       (F.array_contains("splits", "train") & F.array_contains("splits", "test")).alias("in_train_and_test"),
                       (F.size("labels") > 1).alias("label_conflict"))


def face_split_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pictures that falsify the evaluation: stored more than once, above all in training and test data."""
    return repeated_pictures(decoded_with_errors(spark, data_dir).where(F.col("error").isNull()))


def faces(spark: SparkSession, data_dir: str, resize: str = "nearest", order: str = "rgb") -> DataFrame:
    """Every image file with the crop of its first face box (see ``images.crop_faces``)."""
    boxes = best_per_group(read_table(spark, data_dir, "face_boxes"), ["path"], ["box_index"])
    return images.crop_faces(picture_files(spark, data_dir).join(boxes, "path", "left"), SIZE, resize, order)


def stored_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    """``faces``, decoded once per session for all analyses that use them."""
    checkpoint_dir(spark)
    return computed_once(spark, data_dir, "faces", ["image_files", "face_boxes"], lambda: faces(spark, data_dir))


def _crops(found: DataFrame) -> DataFrame:
    return found.where(F.col("status") == "face").select("path", "split", "label", "pixels")


def crops(spark: SparkSession, data_dir: str) -> DataFrame:
    return _crops(stored_faces(spark, data_dir))


def face_crops(spark: SparkSession, data_dir: str) -> DataFrame:
    """First face box of every decoded image, as a 75x75 RGB crop scaled to 0..1."""
    return _crops(faces(spark, data_dir))


def _readable(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_faces(spark, data_dir).where(F.col("status") != "unreadable").select("split", "label")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_index(_readable(spark, data_dir).select("label"))


def emotion_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels numbered 0..k-1 in ascending order."""
    return labels(spark, data_dir)


def emotion_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced weights of the training labels."""
    return class_weights(_readable(spark, data_dir).where(F.col("split") == "train"), "label")


def face_augmented_copies(spark: SparkSession, data_dir: str, copies: int = 1, seed: int = SEED) -> DataFrame:
    """Random affine copies of every training crop."""
    train = crops(spark, data_dir).where(F.col("split") == "train")
    return images.augment(train, copies, seed, SIZE)


def _pipeline() -> Pipeline:
    pool = SQLTransformer(statement=images.pooled_gray_sql(SIZE, BLOCK, "f"))
    assemble = VectorAssembler(inputCols=[f"f{i}" for i in range(POOLED)], outputCol="features")
    softmax = LogisticRegression(featuresCol="features", labelCol="label_index", weightCol="weight",
                                 family="multinomial", regParam=1e-3, elasticNetParam=0.0, maxIter=200)
    return Pipeline(stages=[pool, assemble, softmax])


def _scored(model: PipelineModel, rows: DataFrame) -> DataFrame:
    out = model.transform(rows).withColumn("probs", vector_to_array("probability"))
    top = F.array_max("probs")
    return (out.withColumn("top_prob", top)
            .withColumn("pred_index", (F.array_position("probs", top) - 1).cast("int")))


def _with_index(rows: DataFrame, index: DataFrame) -> DataFrame:
    # The label index has one row per class: a fixed, tiny table.
    return rows.join(F.broadcast(index), "label").withColumn("label_index", F.col("label_index").cast("double"))


def emotion_classifier_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the weighted softmax classifier on training crops, save it with its training
    history, and report accuracy and loss on training and held-out crops."""
    index = labels(spark, data_dir)
    weights = emotion_class_weights(spark, data_dir).select("label", "weight")
    all_crops = crops(spark, data_dir)
    train = (_with_index(all_crops.where(F.col("split") == "train"), index)
             .join(F.broadcast(weights), "label").checkpoint(eager=True))
    model = _pipeline().fit(train)
    model.write().overwrite().save(table_location(spark, scoped_name(MODEL_NAME, data_dir)))
    history = model.stages[-1].summary.objectiveHistory
    write_table(spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(history)],
                                      "iteration int, loss double"), scoped_name("emotion_classifier_history", data_dir))
    test = _with_index(all_crops.where(F.col("split") == "test"), index)
    rows = (_scored(model, train).select(F.lit("train").alias("split"), "label_index", "probs", "pred_index")
            .unionByName(_scored(model, test).select(F.lit("test").alias("split"), "label_index", "probs",
                                                     "pred_index")))
    true_p = F.element_at("probs", (F.col("label_index") + 1).cast("int"))
    return rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("pred_index") == F.col("label_index")).cast("double")).alias("accuracy"),
        F.avg(-F.log(F.greatest(true_p, F.lit(PROB_FLOOR)))).alias("loss"))


def emotion_network_training(spark: SparkSession, data_dir: str, epochs: int = 40) -> DataFrame:
    """Train a network with a hidden layer on the face crops; save it and its epoch log.

    It sees each crop as 15 x 15 gray cells, centred on mid-gray.
    """
    index, weights = labels(spark, data_dir), emotion_class_weights(spark, data_dir).select("label", "weight")
    rows = _with_index(crops(spark, data_dir).where(F.col("split").isin("train", "test")), index)
    pooled = SQLTransformer(statement=images.pooled_gray_sql(SIZE, BLOCK, "f")).transform(rows)
    # Both tables have one row per label.
    ready = pooled.join(F.broadcast(weights), "label", "left").select(
        F.col("path").alias("key"), F.transform("_pooled", lambda v: v * 4 - 2).alias("features"),
        F.col("label_index").cast("int"), F.coalesce("weight", F.lit(1.0)).alias("weight"), (F.col("split") == "test").alias("held_out"))
    layers, log = train_network(ready, index.count(), epochs)
    write_table(spark.createDataFrame([(i, list(layer.shape), layer.ravel().tolist()) for i, layer in enumerate(layers)],
                                      "layer int, shape array<int>, weights array<double>"), scoped_name("emotion_network", data_dir))
    return write_table(spark.createDataFrame(
        log, "epoch int, learning_rate double, accuracy double, loss double, val_accuracy double, val_loss double"),
        scoped_name("emotion_network_log", data_dir))


def load_classifier(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The saved classifier, fitted first when none has been saved yet."""
    path = table_location(spark, scoped_name(MODEL_NAME, data_dir))
    if not path_exists(spark, path):
        emotion_classifier_train(spark, data_dir).collect()
    return PipelineModel.load(path)


def scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    model = load_classifier(spark, data_dir)
    index = labels(spark, data_dir)
    test = crops(spark, data_dir).where(F.col("split") == "test")
    scored = _scored(model, test)
    names = index.select(F.col("label").alias("predicted"), F.col("label_index").alias("pred_index"))
    return scored.join(F.broadcast(names), "pred_index").select("path", "label", "probs", "predicted", "top_prob")


def emotion_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities, predicted label and its probability for every test crop."""
    return scoring(spark, data_dir)


def photo_emotion_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emotion and confidence of every photo's face, or why there is none.

    Faces are resized smoothly here, as for photos that people upload.
    """
    model = load_classifier(spark, data_dir)
    found = faces(spark, data_dir, "bicubic").select("path", "status", "pixels").checkpoint()
    names = labels(spark, data_dir).select(F.col("label").alias("emotion"), F.col("label_index").alias("pred_index"))
    scored = (_scored(model, found.where(F.col("status") == "face")).join(F.broadcast(names), "pred_index")
              .select("path", F.lit("scored").alias("status"), "pixels", "emotion", F.col("top_prob").alias("confidence"),
                      format_percent("top_prob", 2).alias("confidence_text")))
    return scored.unionByName(found.where(F.col("status") != "face"), allowMissingColumns=True)


def save_templates(photos: DataFrame, names: DataFrame, path: str) -> None:
    """Write a model that knows each label by the mean of its photos, one row per label.

    Labels without photos have no template.
    """
    ship_package(photos.sparkSession)

    def add_up(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, list] = {}
        for part in parts:
            for label, pixels in zip(part["label"], part["pixels"]):
                own = sums.setdefault(label, [0, 0.0])
                own[0], own[1] = own[0] + 1, own[1] + np.asarray(pixels, dtype=np.float64)
        yield pd.DataFrame([(label, n, total) for label, (n, total) in sums.items()], columns=["label", "n", "total"])

    # Each task gives one sum per label.
    summed = photos.select("label", "pixels").mapInPandas(add_up, "label string, n long, total array<double>")
    means = (summed.select("label", "n", F.posexplode("total").alias("place", "value")).groupBy("label", "place")
             .agg((F.sum("value") / F.sum("n")).alias("mean")).groupBy("label")
             .agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "mean"))), lambda m: m["mean"]).alias("template")))
    names.join(means, "label", "left").write.mode("overwrite").parquet(path)


def score_by_templates(photos: DataFrame, path: str, softness: float = 10.0) -> DataFrame:
    """``photos`` with the probability of each label, the likeliest label and its probability.

    The model at ``path`` has a row per label. Probabilities fall with the squared distance from its
    template; a label without one has 0, and a model without any gives no prediction.
    """
    model = photos.sparkSession.read.parquet(path).orderBy("label_index").toPandas()
    known = model["template"].notna().to_numpy()
    photos = photos.select("path", "pixels")
    if not known.any():
        return photos.selectExpr("*", "CAST(NULL AS array<double>) AS probs", "CAST(NULL AS string) AS predicted",
                                 "CAST(NULL AS double) AS confidence")
    templates = np.stack(model["template"][known]).astype(np.float64)

    def load() -> Callable[[np.ndarray], np.ndarray]:
        def probabilities(pixels: np.ndarray) -> np.ndarray:
            far = np.stack([((pixels - t) ** 2).sum(axis=1) for t in templates], axis=1) / softness
            near = np.exp(far.min(axis=1, keepdims=True) - far)
            probs = np.zeros((len(pixels), len(known)))
            probs[:, known] = near / near.sum(axis=1, keepdims=True)
            return probs

        return probabilities

    names, top = F.array(*(F.lit(name) for name in model["label"])), F.array_max("probs")
    return score_batches(photos, "pixels", load, templates.shape[1]).select(
        "*", F.element_at(names, F.array_position("probs", top).cast("int")).alias("predicted"), top.alias("confidence"))


def supplied_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every photo scored by a model file that expects bilinear faces in blue-green-red order.

    The model is written from the training photos first.
    """
    checkpoint_dir(spark)
    photos = _crops(faces(spark, data_dir, "bilinear", "bgr")).checkpoint()
    path = table_location(spark, scoped_name("emotion_templates", data_dir))
    save_templates(photos.where(F.col("split") == "train"), labels(spark, data_dir), path)
    return score_by_templates(photos, path)


def emotion_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per scored image and class: probability, percent text and winner flag."""
    scored = scoring(spark, data_dir)
    index = labels(spark, data_dir)
    rows = scored.select("path", "predicted", F.posexplode("probs").alias("label_index", "probability"))
    return (rows.join(F.broadcast(index), "label_index")
            .select("path", F.col("label_index").cast("int"), "label", "probability",
                    format_percent("probability", 1).alias("percent"),
                    (F.col("label") == F.col("predicted")).alias("is_top")))


def eval_sample(spark: SparkSession, data_dir: str, per_class: int = 100, seed: int = SEED) -> DataFrame:
    test = crops(spark, data_dir).where(F.col("split") == "test").select("path", "label")
    return sample_per_group(test, "label", per_class, seed, "path")


def emotion_eval_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 100 random test crops per label."""
    return eval_sample(spark, data_dir)


def _sample_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    sample = eval_sample(spark, data_dir).select("path")
    return scoring(spark, data_dir).join(sample, "path").select(
        F.col("label").alias("actual"), "predicted")


def emotion_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual-by-predicted counts on the evaluation sample, all 49 cells."""
    return metrics.confusion_matrix(_sample_predictions(spark, data_dir), labels(spark, data_dir))


def emotion_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-label precision, recall, F-score and support on the evaluation sample."""
    return metrics.classification_report(_sample_predictions(spark, data_dir))


SEGMENT_GRID = 5  # the 15x15 pooled grid is cut into 5x5 segments of 3x3 cells
VARIANTS = 1000
SHOWN = 10


def emotion_explanations(spark: SparkSession, data_dir: str, variants: int = VARIANTS,
                         seed: int = SEED) -> DataFrame:
    """Segment attributions for the top predicted class of every scored test crop.

    For each image, ``variants`` random on/off masks over 25 square segments are scored
    with the classifier (masked segments set to black), and a ridge regression of the
    top class's probability on the masks, weighted by closeness to the whole image,
    gives each segment's push up or down (LIME, Ribeiro et al. 2016). Each image is one
    group of fixed size; the ten strongest segments are reported.
    """
    model = load_classifier(spark, data_dir)
    softmax = model.stages[-1]
    coef = softmax.coefficientMatrix.toArray()
    bias = softmax.interceptVector.toArray()
    index = labels(spark, data_dir)
    pooled = model.stages[0].transform(crops(spark, data_dir).where(F.col("split") == "test"))
    feats = pooled.select("path", F.col("_pooled").alias("pooled"))
    cells = SIZE // BLOCK
    seg_of_cell = np.array([(r // (cells // SEGMENT_GRID)) * SEGMENT_GRID + (c // (cells // SEGMENT_GRID))
                            for r in range(cells) for c in range(cells)])
    n_seg = SEGMENT_GRID * SEGMENT_GRID

    def explain(pdf: pd.DataFrame) -> pd.DataFrame:
        path = pdf["path"].iloc[0]
        x = np.asarray(pdf["pooled"].iloc[0], dtype=np.float64)
        rng = np.random.default_rng(int.from_bytes(hashlib.blake2b(f"{seed}|{path}".encode(), digest_size=8).digest(), "big"))
        masks = rng.integers(0, 2, size=(variants, n_seg))
        masks[0] = 1
        feats_v = masks[:, seg_of_cell] * x
        logits = feats_v @ coef.T + bias
        logits -= logits.max(axis=1, keepdims=True)
        probs = np.exp(logits)
        probs /= probs.sum(axis=1, keepdims=True)
        top = int(np.argmax(probs[0]))
        y = probs[:, top]
        dist = 1 - masks.sum(axis=1) / np.sqrt(n_seg * np.maximum(masks.sum(axis=1), 1))
        w = np.exp(-(dist ** 2) / 0.25 ** 2)
        design = np.hstack([np.ones((variants, 1)), masks])
        wd = design * w[:, None]
        ridge = np.eye(n_seg + 1)
        ridge[0, 0] = 0.0
        beta = np.linalg.solve(design.T @ wd + ridge, wd.T @ y)[1:]
        order = np.argsort(-np.abs(beta), kind="stable")[:SHOWN]
        return pd.DataFrame({"path": path, "top_index": top, "segment": order.astype(np.int32),
                             "rank": np.arange(1, len(order) + 1, dtype=np.int32),
                             "weight": beta[order]})

    ship_package(spark)
    out = feats.groupBy("path").applyInPandas(
        explain, "path string, top_index int, segment int, rank int, weight double")
    names = index.select(F.col("label").alias("top_label"), F.col("label_index").alias("top_index"))
    return (out.join(F.broadcast(names), "top_index")
            .select("path", "top_label", "segment", "rank", "weight",
                    F.when(F.col("weight") >= 0, "up").otherwise("down").alias("direction")))
