"""Face-embedding gallery matching.

Gallery images with exactly one face are enrolled under a person's display name. Every
probe face is matched to the nearest enrolled face within a distance tolerance.

Exact matching must compare each probe face with each enrolled face. It is done as a blocked
join: probe faces and enrolled faces are each cut into blocks of bounded size, every
(probe block, gallery block) pair meets in one `cogroup` task, and numpy scores the block in
one matrix operation. Only pairs within tolerance leave the task, so nothing of size
probes x gallery is ever materialised, broadcast or collected. The approximate variant uses
locality-sensitive hashing: faces that share a key of several random projections are compared.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import display_name, euclidean_distance, file_name, file_stem, match_score
from ..operators import connected_components, stored_values, union_keep_first

NAME_PARTS = ["suffix", "first_name", "middle_name", "last_name", "gen_suffix"]
DEFAULT_TOLERANCE = 0.5
# Largest number of faces per side of one scored block.
BLOCK_FACES = 8192
# Pairs of a block whose distances are estimated at a time, and candidates measured at a time: both bound a task's memory.
ESTIMATED_PAIRS, MEASURED_PAIRS = 1 << 20, 1 << 14

CANDIDATE_TYPE = "array<struct<label:string,distance:double>>"
MATCH_COLUMNS = [
    "item_id",
    "position",
    "path",
    "stem",
    "n_faces",
    "label",
    "gallery_item_id",
    "distance",
    "score",
    "status",
    "candidates",
]


def person_display_names(people: DataFrame) -> DataFrame:
    """One display name per person row: title, given, middle, family name and suffix."""
    parts = [F.when(F.trim(F.col(p)) != "", F.col(p)) for p in NAME_PARTS]
    return people.select("id", "first_name", display_name(*parts).alias("display_name"))


def enroll_gallery(items: DataFrame, people: DataFrame) -> DataFrame:
    """Gallery images with their status and label; only single-face images are enrolled.

    The label is the display name of the person whose id is the file stem (the binary-least
    one when the id repeats), else the stem itself.
    """
    names = person_display_names(people).groupBy("id").agg(F.min("display_name").alias("_name"))
    gallery = items.filter(F.col("role") == "gallery").select(
        "item_id",
        "path",
        file_stem("path").alias("stem"),
        F.size("vectors").cast("int").alias("n_faces"),
    )
    joined = gallery.join(names, F.trim(gallery["stem"]).try_cast("bigint") == names["id"], "left")
    status = (
        F.when(F.col("n_faces") == 1, "enrolled")
        .when(F.col("n_faces") == 0, "no_face")
        .otherwise("several_faces")
    )
    return joined.select(
        "item_id",
        "path",
        "stem",
        F.col("id").alias("person_id"),
        F.coalesce(F.col("_name"), F.col("stem")).alias("label"),
        status.alias("status"),
        "n_faces",
    )


def enrolled_faces(items: DataFrame, enrolled: DataFrame) -> DataFrame:
    """(gallery_item_id, label, vector) of every enrolled image."""
    vecs = items.filter((F.col("role") == "gallery") & (F.size("vectors") == 1)).select(
        "item_id", F.get("vectors", 0).alias("vector")
    )
    return (
        enrolled.filter(F.col("status") == "enrolled")
        .select("item_id", "label")
        .join(vecs, "item_id")
        .select(F.col("item_id").alias("gallery_item_id"), "label", "vector")
    )


def probe_faces(items: DataFrame) -> DataFrame:
    """One row per probe face (position from 1), plus one row with null position for a faceless probe."""
    probes = items.filter(F.col("role") == "probe")
    return probes.select(
        "item_id",
        "path",
        file_stem("path").alias("stem"),
        F.size("vectors").cast("int").alias("n_faces"),
        F.posexplode_outer("vectors").alias("_pos", "vector"),
    ).select(
        "item_id",
        F.when(F.col("vector").isNotNull(), F.col("_pos") + 1).cast("int").alias("position"),
        "path",
        "stem",
        "n_faces",
        "vector",
    )


def _distances(p: np.ndarray, g: np.ndarray, pi: np.ndarray, gi: np.ndarray) -> np.ndarray:
    return np.sqrt(((p[pi] - g[gi]) ** 2).sum(axis=1))


def _score_block(tolerance: float):
    """Pairs of two blocks within `tolerance` plus the radius of either side."""

    def score(probes: pd.DataFrame, gallery: pd.DataFrame) -> pd.DataFrame:
        cols = ["item_id", "position", "gallery_item_id", "label", "distance"]
        if probes.empty or gallery.empty:
            return pd.DataFrame(columns=cols)
        p = np.array(probes["vector"].tolist(), dtype=float)
        g = np.array(gallery["enrolled"].tolist(), dtype=float)
        # Squared distances as |p|^2 + |g|^2 - 2 p.g, for some probes at a time: never a matrix of the whole
        # block, nor a probes x gallery x dimensions array. The slack covers rounding in the expansion;
        # candidates are then measured directly and cut at the tolerance.
        pp, gg = (p * p).sum(axis=1), (g * g).sum(axis=1)
        rp, rg = probes["radius"].to_numpy(dtype=float), gallery["enrolled_radius"].to_numpy(dtype=float)
        found = [(np.zeros(0, dtype=int), np.zeros(0, dtype=int), np.zeros(0))]
        step = max(1, ESTIMATED_PAIRS // len(g))
        for start in range(0, len(p), step):
            some = slice(start, start + step)
            size = pp[some, None] + gg
            near = size - 2.0 * (p[some] @ g.T) <= (tolerance + rp[some, None] + rg) ** 2 + 1e-9 * size + 1e-12
            pi, gi = np.nonzero(near)
            pi += start
            for i in range(0, len(pi), MEASURED_PAIRS):
                a, b = pi[i : i + MEASURED_PAIRS], gi[i : i + MEASURED_PAIRS]
                dist = _distances(p, g, a, b)
                keep = dist <= tolerance + rp[a] + rg[b]
                found.append((a[keep], b[keep], dist[keep]))
        pi, gi, dist = map(np.concatenate, zip(*found, strict=True))
        return pd.DataFrame(
            {
                "item_id": probes["item_id"].to_numpy()[pi],
                "position": probes["position"].to_numpy()[pi],
                "gallery_item_id": gallery["gallery_item_id"].to_numpy()[gi],
                "label": gallery["label"].to_numpy()[gi],
                "distance": dist,
            },
            columns=cols,
        )

    return score


def exact_pairs_within(probes: DataFrame, gallery: DataFrame, tolerance: float, block: int = BLOCK_FACES) -> DataFrame:
    """Every (probe face, enrolled face) pair at Euclidean distance <= tolerance.

    Each side is hashed into enough blocks to keep a block under `block` faces; probe rows
    are copied once per gallery block and gallery rows once per probe block, and each
    (probe block, gallery block) cell is scored in one task. If both sides have a `radius`, they are
    balls around their vectors, and pairs whose balls come within the tolerance are returned. Block
    numbers have one type on both sides, or equal ones would be sent to different tasks.
    """
    balls = "radius" in probes.columns and "radius" in gallery.columns
    radius = F.col("radius") if balls else F.lit(0.0)
    n_p = probes.count()
    n_g = gallery.count()
    bp = max(1, math.ceil(n_p / block))
    bg = max(1, math.ceil(n_g / block))
    p = probes.select(
        "item_id",
        "position",
        "vector",
        radius.alias("radius"),
        F.pmod(F.xxhash64("item_id", "position"), F.lit(bp)).cast("int").alias("_pb"),
        F.explode(F.sequence(F.lit(0), F.lit(bg - 1))).alias("_gb"),
    )
    g = gallery.select(
        "gallery_item_id",
        "label",
        F.col("vector").alias("enrolled"),
        radius.alias("enrolled_radius"),
        F.pmod(F.xxhash64("gallery_item_id"), F.lit(bg)).cast("int").alias("_gb"),
        F.explode(F.sequence(F.lit(0), F.lit(bp - 1))).alias("_pb"),
    )
    return (
        p.groupBy("_pb", "_gb")
        .cogroup(g.groupBy("_pb", "_gb"))
        .applyInPandas(
            _score_block(tolerance),
            "item_id long, position int, gallery_item_id long, label string, distance double",
        )
    )


def approx_pairs_within(
    probes: DataFrame, gallery: DataFrame, tolerance: float, tables: int = 20, bits: int = 10, seed: int = 17
) -> DataFrame:
    """Pairs within tolerance among those that share a hash key; every pair returned is exact.

    Each of `tables` keys says on which side of `bits` random planes through the gallery's centre a
    face lies. Close faces agree on some key almost surely, while unrelated ones agree on one of
    1,024 by chance: about 2% of all pairs meet. Those are told apart by all planes at once: a face
    within the tolerance is seen from the centre at a small angle, so few planes lie between the two.
    Only pairs that pass leave the join, and only to them the vectors are joined. An empty gallery
    has no pairs.
    """
    means = gallery.select(F.posexplode("vector").alias("i", "x")).groupBy("i").agg(F.avg("x").alias("x")).orderBy("i")
    centre = np.array([r["x"] for r in means.collect()])
    if not len(centre):
        return exact_pairs_within(probes, gallery, tolerance)
    n_planes = tables * bits
    words = math.ceil(n_planes / 64)
    planes = np.random.default_rng(seed).standard_normal((len(centre), n_planes))

    @F.pandas_udf("keys array<long>, sides array<long>, most int")
    def hashed(vectors: pd.Series) -> pd.DataFrame:
        away = np.array(vectors.tolist(), dtype=float).reshape(-1, len(centre)) - centre
        sides = away @ planes > 0
        keys = sides.reshape(-1, tables, bits) @ (1 << np.arange(bits)) + (np.arange(tables) << bits)
        packed = np.packbits(np.pad(sides, ((0, 0), (0, words * 64 - n_planes))), axis=1).view(np.int64)
        # A plane lies between two faces with the probability angle / pi; five standard deviations are added.
        sine = tolerance / np.maximum(np.sqrt((away**2).sum(axis=1)), tolerance + 1e-12)
        share = np.where(sine < 1 - 1e-9, np.arcsin(np.minimum(sine, 1)) / np.pi, 1.0)
        most = np.ceil(n_planes * share + 5 * np.sqrt(n_planes * share * (1 - share))).astype(np.int32)
        return pd.DataFrame({"keys": list(keys), "sides": list(packed), "most": most})

    def on_keys(faces: DataFrame, ids: list[str], vector: str, side: str) -> DataFrame:
        seen = faces.select(*ids, hashed(vector).alias("h"))
        return seen.select(*ids, F.col("h.most").alias(f"{side}_most"), *[F.get("h.sides", i).alias(f"{side}{i}") for i in range(words)], F.explode("h.keys").alias("key"))

    p = probes.filter(F.col("vector").isNotNull()).select("item_id", "position", "vector")
    g = gallery.filter(F.col("vector").isNotNull()).select("gallery_item_id", "label", F.col("vector").alias("enrolled"))
    between = sum((F.bit_count(F.col(f"p{i}").bitwiseXOR(F.col(f"g{i}"))) for i in range(words)), F.lit(0))
    near = (
        on_keys(p, ["item_id", "position"], "vector", "p")
        .join(on_keys(g, ["gallery_item_id"], "enrolled", "g"), "key")
        .filter(between <= F.col("p_most"))
        .select("item_id", "position", "gallery_item_id")
        .distinct()
    )
    measured = near.join(p, ["item_id", "position"]).join(g, "gallery_item_id")
    return measured.withColumn("distance", euclidean_distance("vector", "enrolled")).filter(F.col("distance") <= tolerance).select(
        "item_id", "position", "gallery_item_id", "label", "distance"
    )


def label_probes(probes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Nearest match (ties to the smaller label, then gallery item) and all candidates per probe face."""
    best = pairs.groupBy("item_id", "position").agg(
        F.min(F.struct("distance", "label", "gallery_item_id")).alias("_best"),
        F.array_sort(F.collect_list(F.struct("distance", "label"))).alias("_cands"),
    )
    out = probes.join(best, ["item_id", "position"], "left")
    matched = F.col("_best").isNotNull()
    cands = F.transform(F.coalesce("_cands", F.array()), lambda s: F.struct(s["label"].alias("label"), s["distance"].alias("distance")))
    return out.select(
        "item_id",
        "position",
        "path",
        "stem",
        "n_faces",
        F.when(matched, F.col("_best.label")).otherwise(F.col("stem")).alias("label"),
        F.col("_best.gallery_item_id").alias("gallery_item_id"),
        F.col("_best.distance").alias("distance"),
        match_score(F.col("_best.distance")).alias("score"),
        F.when(F.col("position").isNull(), "no_face").when(matched, "matched").otherwise("unknown").alias("status"),
        cands.cast(CANDIDATE_TYPE).alias("candidates"),
    )


def match_probe_faces(
    items: DataFrame, people: DataFrame, tolerance: float = DEFAULT_TOLERANCE, approximate: bool = False
) -> DataFrame:
    """Label every probe face with its nearest enrolled face within tolerance."""
    enrolled = enroll_gallery(items, people)
    gallery = enrolled_faces(items, enrolled)
    probes = probe_faces(items)
    with_vec = probes.filter(F.col("vector").isNotNull())
    if approximate:
        pairs = approx_pairs_within(with_vec, gallery, tolerance)
    else:
        pairs = exact_pairs_within(with_vec, gallery, tolerance)
    return label_probes(probes.drop("vector"), pairs).select(*MATCH_COLUMNS)


def _near_groups(faces: DataFrame, tolerance: float) -> DataFrame:
    """Links `a`, `b` between groups that have faces within the tolerance. `faces`: group, vector.

    Each group lies in a ball around its mean. Only groups whose balls come within the tolerance are looked at
    further, and of those only the faces that are near enough to the other ball.
    """
    n_dims = faces.select(F.max(F.size("vector"))).first()[0] or 0
    centres = faces.groupBy("group").agg(F.array(*[F.avg(F.get("vector", i)) for i in range(n_dims)]).alias("centre"))
    placed = faces.join(centres, "group").withColumn("away", euclidean_distance("vector", "centre"))
    # Slightly wider than measured, as means and distances are rounded.
    balls = stored_values(placed.groupBy("group").agg(F.first("centre").alias("vector"), (F.max("away") + 1e-6).alias("radius")), "face-groups")
    near = exact_pairs_within(
        balls.select(F.col("group").alias("item_id"), F.lit(1).alias("position"), "vector", "radius"),
        balls.select(F.col("group").alias("gallery_item_id"), F.lit("").alias("label"), "vector", "radius"),
        tolerance,
    ).filter("item_id < gallery_item_id")
    near = stored_values(near.select(F.col("item_id").alias("a"), F.col("gallery_item_id").alias("b")), "near-groups")

    def side(own: str, other: str) -> DataFrame:
        ball = balls.select(F.col("group").alias(other), F.col("vector").alias("centre"), "radius")
        members = near.join(faces.select(F.col("group").alias(own), "vector"), own).join(ball, other)
        inside = euclidean_distance("vector", "centre") <= F.col("radius") + tolerance
        return members.filter(inside).select("a", "b", F.col("vector").alias(f"face_{own}"))

    pairs = side("a", "b").join(side("b", "a"), ["a", "b"])
    return pairs.filter(euclidean_distance("face_a", "face_b") <= tolerance).select("a", "b").distinct()


def group_faces(faces: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Add `group`, the same for all faces that are linked over any number of steps of at most `tolerance`.

    Most links are found by hashing, which gives preliminary groups. Hashing can miss links, so the groups are
    compared exactly as balls (see `_near_groups`): far fewer comparisons than all pairs of faces, and none lost.
    `faces` has a `vector`; a group is named by one of its faces, with an arbitrary number.
    """
    faces = stored_values(faces.withColumn("face", F.monotonically_increasing_id()), "faces")
    hashed = approx_pairs_within(
        faces.select(F.col("face").alias("item_id"), F.lit(1).alias("position"), "vector"),
        faces.select(F.col("face").alias("gallery_item_id"), F.lit("").alias("label"), "vector"),
        tolerance,
    )

    def joined(column: str, links: DataFrame) -> DataFrame:
        found = connected_components(links).withColumnsRenamed({"node": column, "component": "_component"})
        return faces.join(found, column, "left").withColumn("group", F.coalesce("_component", column)).drop("_component")

    faces = stored_values(joined("face", hashed.select(F.col("item_id").alias("a"), F.col("gallery_item_id").alias("b"))), "grouped-faces")
    return joined("group", _near_groups(faces, tolerance)).drop("face")


def group_unknown_faces(items: DataFrame, people: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Unmatched probe faces grouped by person: each face with the first face of its group, and the group's faces and images."""
    unknown = match_probe_faces(items, people, tolerance).filter("status = 'unknown'").select("item_id", "position")
    faces = probe_faces(items).select("item_id", "position", "path", "vector").join(unknown, ["item_id", "position"])
    grouped = stored_values(group_faces(faces, tolerance).drop("vector"), "unknown-faces")
    groups = grouped.groupBy("group").agg(
        F.min(F.struct("item_id", "position")).alias("_first"), F.count("*").alias("n_faces"), F.count_distinct("item_id").alias("n_images")
    )
    first = [F.col("_first.item_id").alias("group_item_id"), F.col("_first.position").alias("group_position")]
    return grouped.join(groups, "group").select("item_id", "position", "path", *first, "n_faces", "n_images")


def gallery_match_report(items: DataFrame, people: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """One row per gallery image, probe face and faceless probe; gallery rows win a key clash."""
    enrolled = enroll_gallery(items, people)
    empty = F.array().cast(CANDIDATE_TYPE)
    gallery_rows = enrolled.select(
        F.lit("gallery").alias("role"),
        "item_id",
        F.when(F.col("status") == "enrolled", F.lit(1)).cast("int").alias("position"),
        F.col("label").alias("known"),
        file_name("path").alias("basename"),
        F.col("path").alias("image_path"),
        F.col("n_faces").alias("totfaces"),
        F.lit(tolerance).alias("tolerance"),
        F.lit(None).cast("double").alias("distance"),
        F.lit(None).cast("double").alias("probability"),
        "status",
        empty.alias("candidates"),
    )
    probe_rows = match_probe_faces(items, people, tolerance).select(
        F.lit("probe").alias("role"),
        "item_id",
        "position",
        F.col("label").alias("known"),
        file_name("path").alias("basename"),
        F.col("path").alias("image_path"),
        F.col("n_faces").alias("totfaces"),
        F.lit(tolerance).alias("tolerance"),
        "distance",
        F.col("score").alias("probability"),
        "status",
        "candidates",
    )
    return union_keep_first([gallery_rows, probe_rows], ["role", "item_id", "position"])
