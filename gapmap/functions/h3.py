"""H3 cells at resolution 6 as plain Spark columns: no Python runs per row.

A point is projected onto the nearest face of an icosahedron and rounded to a triangular lattice whose
points are written a + b*w, with w a third of a full turn. Seven cells make up a cell of the next coarser
resolution, so an id's digits are remainders: each follows from (a + t*b) mod 7. What remains after six
divisions is one of 122 base cells. A face sees the digits of a base cell turned by multiples of 60 degrees
against its home face. `_frames` finds those turns by comparing where the seven parts of a base cell lie.

Face centres, axes, base cells and the id layout are those of the H3 specification (h3geo.org, by Uber
Technologies, Apache License 2.0).
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESOLUTION = 6

#: Latitude, longitude and the azimuth of the lattice's first axis at the centre of each face, in radians.
FACES = (
    (0.803582649718989942, 1.248397419617396099, 5.619958268523939882),
    (1.307747883455638156, 2.536945009877921159, 5.760339081714187279),
    (1.054751253523952054, -1.347517358900396623, 0.780213654393430055),
    (0.600191595538186799, -0.450603909469755746, 0.430469363979999913),
    (0.491715428198773866, 0.401988202911306943, 6.130269123335111400),
    (0.172745327415618701, 1.678146885280433686, 2.692877706530642877),
    (0.605929321571350690, 2.953923329812411617, 2.982963003477243874),
    (0.427370518328979641, -1.888876200336285401, 3.532912002790141181),
    (-0.079066118549212831, -0.733429513380867741, 3.494305004259568154),
    (-0.230961644455383637, 0.506495587332349035, 3.003214169499538391),
    (0.079066118549212831, 2.408163140208925497, 5.930472956509811562),
    (0.230961644455383637, -2.635097066257444203, 0.138378484090254847),
    (-0.172745327415618701, -1.463445768309359553, 0.448714947059150361),
    (-0.605929321571350690, -0.187669323777381622, 0.158629650112549365),
    (-0.427370518328979641, 1.252716453253507838, 5.891865957979238535),
    (-0.600191595538186799, 2.690988744120037492, 2.711123289609793325),
    (-0.491715428198773866, -2.739604450678486295, 3.294508837434268316),
    (-0.803582649718989942, -1.893195233972397139, 3.804819692245439833),
    (-1.307747883455638156, -0.604647643711872080, 3.664438879055192436),
    (-1.054751253523952054, 1.794075294689396615, 2.361378999196363184),
)

#: Home face and lattice position (i, j, k) of each base cell, 0-121.
BASE_CELLS = (
    (1, 1, 0, 0), (2, 1, 1, 0), (1, 0, 0, 0), (2, 1, 0, 0), (0, 2, 0, 0),
    (1, 1, 1, 0), (1, 0, 0, 1), (2, 0, 0, 0), (0, 1, 0, 0), (2, 0, 1, 0),
    (1, 0, 1, 0), (1, 0, 1, 1), (3, 1, 0, 0), (3, 1, 1, 0), (11, 2, 0, 0),
    (4, 1, 0, 0), (0, 0, 0, 0), (6, 0, 1, 0), (0, 0, 0, 1), (2, 0, 1, 1),
    (7, 0, 0, 1), (2, 0, 0, 1), (0, 1, 1, 0), (6, 0, 0, 1), (10, 2, 0, 0),
    (6, 0, 0, 0), (3, 0, 0, 0), (11, 1, 0, 0), (4, 1, 1, 0), (3, 0, 1, 0),
    (0, 0, 1, 1), (4, 0, 0, 0), (5, 0, 1, 0), (0, 0, 1, 0), (7, 0, 1, 0),
    (11, 1, 1, 0), (7, 0, 0, 0), (10, 1, 0, 0), (12, 2, 0, 0), (6, 1, 0, 1),
    (7, 1, 0, 1), (4, 0, 0, 1), (3, 0, 0, 1), (3, 0, 1, 1), (4, 0, 1, 0),
    (6, 1, 0, 0), (11, 0, 0, 0), (8, 0, 0, 1), (5, 0, 0, 1), (14, 2, 0, 0),
    (5, 0, 0, 0), (12, 1, 0, 0), (10, 1, 1, 0), (4, 0, 1, 1), (12, 1, 1, 0),
    (7, 1, 0, 0), (11, 0, 1, 0), (10, 0, 0, 0), (13, 2, 0, 0), (10, 0, 0, 1),
    (11, 0, 0, 1), (9, 0, 1, 0), (8, 0, 1, 0), (6, 2, 0, 0), (8, 0, 0, 0),
    (9, 0, 0, 1), (14, 1, 0, 0), (5, 1, 0, 1), (16, 0, 1, 1), (8, 1, 0, 1),
    (5, 1, 0, 0), (12, 0, 0, 0), (7, 2, 0, 0), (12, 0, 1, 0), (10, 0, 1, 0),
    (9, 0, 0, 0), (13, 1, 0, 0), (16, 0, 0, 1), (15, 0, 1, 1), (15, 0, 1, 0),
    (16, 0, 1, 0), (14, 1, 1, 0), (13, 1, 1, 0), (5, 2, 0, 0), (8, 1, 0, 0),
    (14, 0, 0, 0), (9, 1, 0, 1), (14, 0, 0, 1), (17, 0, 0, 1), (12, 0, 0, 1),
    (16, 0, 0, 0), (17, 0, 1, 1), (15, 0, 0, 1), (16, 1, 0, 1), (9, 1, 0, 0),
    (15, 0, 0, 0), (13, 0, 0, 0), (8, 2, 0, 0), (13, 0, 1, 0), (17, 1, 0, 1),
    (19, 0, 1, 0), (14, 0, 1, 0), (19, 0, 1, 1), (17, 0, 1, 0), (13, 0, 0, 1),
    (17, 0, 0, 0), (16, 1, 0, 0), (9, 2, 0, 0), (15, 1, 0, 1), (15, 1, 0, 0),
    (18, 0, 1, 1), (18, 0, 0, 1), (19, 0, 0, 1), (17, 1, 0, 0), (19, 0, 0, 0),
    (18, 0, 1, 0), (18, 1, 0, 1), (19, 2, 0, 0), (19, 1, 0, 0), (18, 0, 0, 0),
    (19, 1, 0, 1), (18, 1, 0, 0),
)

#: The twelve base cells with five neighbours; their digit 1 is left out.
PENTAGONS = (4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117)

#: Distance of neighbouring base cells on a face's plane, which touches the unit sphere.
BASE_SPACING = 0.38196601125010500003
#: Lattice steps at resolution 6 between neighbouring base cells.
STEPS = 7 ** (RESOLUTION // 2)

#: Lattice step (a, b) of each digit, and the digits in order of direction, counter-clockwise.
DIGIT_STEPS = ((0, 0), (-1, -1), (0, 1), (-1, 0), (1, 0), (0, -1), (1, 1))
AROUND = (4, 6, 2, 3, 1, 5)
TURNED = [[0] + [AROUND[(AROUND.index(d) + turn) % 6] for d in range(1, 7)] for turn in range(6)]

_W = complex(-0.5, math.sqrt(0.75))


def _planes() -> np.ndarray:
    """Per face its centre and the plane's two axes as vectors."""
    lat, lng, azimuth = np.array(FACES).T[:, :, None]
    centre = np.hstack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)])
    north = np.hstack([-np.sin(lat) * np.cos(lng), -np.sin(lat) * np.sin(lng), np.cos(lat)])
    east = np.hstack([-np.sin(lng), np.cos(lng), 0 * lng])
    return np.stack([centre, np.cos(azimuth) * north + np.sin(azimuth) * east, np.sin(azimuth) * north - np.cos(azimuth) * east], 1)


PLANES = _planes()


def _on_sphere(face: int, at: complex) -> np.ndarray:
    centre, first, second = PLANES[face]
    vector = centre + BASE_SPACING * (at.real * first + at.imag * second)
    return vector / np.linalg.norm(vector)


def _part(digit: int) -> complex:
    """Where a base cell's part lies from its centre, in base cell spacings."""
    a, b = DIGIT_STEPS[digit]
    return (a + b * _W) / (2 - _W)


def _frames() -> dict[tuple[int, int, int, int], tuple[int, int]]:
    """(face, a, b, first digit other than 0) -> base cell there, and by how many sixths of a turn its digits
    on that face precede those of its id."""
    homes = [(face, (i - k) + (j - k) * _W) for face, i, j, k in BASE_CELLS]
    centres = np.array([_on_sphere(*home) for home in homes])
    parts = []
    for cell, (face, at) in enumerate(homes):
        lies = {d: _on_sphere(face, at + _part(d)) for d in AROUND}
        if cell in PENTAGONS:  # digit 3 lies on the home face, the others a fifth of a turn apart
            axis, start = centres[cell], lies[3]
            along = axis * (axis @ start)
            lies = {}
            for n, d in enumerate((3, 5, 4, 6, 2)):
                turn = 2 * math.pi * n / 5
                lies[d] = along + (start - along) * math.cos(turn) + np.cross(axis, start) * math.sin(turn)
        parts.append(lies)
    frames = {}
    for face in range(20):
        for a, b in ((a, b) for a in range(-2, 3) for b in range(-2, 3) if abs(a - b) <= 2):
            at = a + b * _W
            cell = int(np.argmax(centres @ _on_sphere(face, at)))
            for digit in AROUND:
                lies = at + _part(digit)
                beyond = max((lies * complex(math.cos(t), -math.sin(t))).real for t in (math.pi / 3, math.pi, -math.pi / 3)) - 1
                if cell in PENTAGONS and beyond > 0.3:
                    continue  # the face does not reach that part
                there = _on_sphere(face, lies)
                own = max(parts[cell], key=lambda d: float(parts[cell][d] @ there))
                frames[face, a, b, digit] = cell, (AROUND.index(own) - AROUND.index(digit)) % 6
            frames[face, a, b, 0] = cell, 0
    return frames


FRAMES = _frames()


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _numbers(values) -> Column:
    """A constant array of whole numbers."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<int>")


_PLANE_NUMBERS = ",".join(repr(float(v)) for v in PLANES.ravel())


def _plane(face: Column, vector: int) -> list[Column]:
    """x, y and z of a face's centre (0) or of its plane's first or second axis (1, 2)."""
    table = F.split(F.lit(_PLANE_NUMBERS), ",").cast("array<double>")
    return [table[face * 9 + (vector * 3 + n)] for n in range(3)]


def _dot(a: Column, b: list[Column]) -> Column:
    return a["x"] * b[0] + a["y"] * b[1] + a["z"] * b[2]


def _even(level: Column, if_even: object, if_odd: object) -> Column:
    return F.when(level % 2 == 0, if_even).otherwise(if_odd)


def _step(digit: Column, axis: int) -> Column:
    return _numbers(step[axis] for step in DIGIT_STEPS)[digit]


def _digit_at(at: Column | dict[str, Column], level: Column) -> Column:
    """The digit of a lattice point: its place among the seven parts of the next coarser cell."""
    digit_of = [0] * 14
    for digit, (i, j) in enumerate(DIGIT_STEPS):
        digit_of[(i + 4 * j) % 7] = digit_of[7 + (i + 2 * j) % 7] = digit
    remainder = F.pmod(at["a"] + _even(level, 4, 2) * at["b"], F.lit(7)) + _even(level, 0, 7)
    return _numbers(digit_of)[remainder.cast("int")]


def _coarser(at: Column | dict[str, Column], level: Column, digit: Column) -> tuple[Column, Column]:
    """A lattice point without its digit, on the next coarser lattice.

    That one is wider by the factor 3 + w at even resolutions and 2 - w at odd ones.
    """
    a, b = at["a"] - _step(digit, 0), at["b"] - _step(digit, 1)
    return (_even(level, 2 * a + b, 3 * a - b) / 7).cast("long"), (_even(level, 3 * b - a, a + 2 * b) / 7).cast("long")


def _parent(at: Column, level: Column) -> Column:
    """Takes a lattice point's digit off and moves to the next coarser lattice."""

    def up(digit: Column) -> Column:
        a, b = _coarser(at, level, digit)
        first = F.when(digit > 0, digit).otherwise(at["first"])
        return F.struct(a.alias("a"), b.alias("b"), first.alias("first"), F.concat(F.array(digit), at["digits"]).alias("digits"))

    return _let(_digit_at(at, level), up)


def _frame_at(face: Column, at: Column | dict[str, Column]) -> Column:
    """Base cell * 6 + turn at a face's point on the coarsest lattice; -1 where there is none."""
    lookup = [-1] * (20 * 25 * 7)
    for (f, i, j, digit), (cell, turn) in FRAMES.items():
        lookup[((f * 5 + i + 2) * 5 + j + 2) * 7 + digit] = cell * 6 + turn
    place = ((face * 5 + at["a"] + 2) * 5 + at["b"] + 2) * 7 + at["first"]
    return _numbers(lookup)[place.cast("int")]


def _turned(frame: Column, digit: Column) -> Column:
    """A face's digit as the id of its base cell has it."""
    return _numbers(d for row in TURNED for d in row)[(frame % 6) * 7 + digit]


def _id_text(frame: Column, path: Column) -> Column:
    head = (1 << 59) | (RESOLUTION << 52) | ((1 << 3 * (15 - RESOLUTION)) - 1)
    cell = F.shiftleft(F.floor(frame / 6).cast("long"), 45) + F.shiftleft(path, 3 * (15 - RESOLUTION)) + F.lit(head)
    return F.when(frame >= 0, F.lower(F.hex(cell)))


def _nearest_corner(u: Column, v: Column) -> Column:
    """struct(far, a, b) of the lattice point nearest to u + v*w."""

    def corner(i: int, j: int) -> Column:
        a, b = F.floor(u) + i, F.floor(v) + j
        da, db = u - a, v - b
        return F.struct((da * da - da * db + db * db).alias("far"), a.alias("a"), b.alias("b"))

    return F.array_min(F.array(*(corner(i, j) for i in (0, 1) for j in (0, 1))))


def _cell_at(face: Column, a: Column, b: Column) -> Column:
    """Id text of the cell at lattice point (a, b) of a face."""
    walk = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"), F.lit(0).alias("first"), F.array().cast("array<int>").alias("digits"))
    walk = F.aggregate(_numbers(range(RESOLUTION, 0, -1)), walk, _parent)

    def text(at: Column) -> Column:
        def packed(frame: Column) -> Column:
            return _id_text(frame, F.aggregate(at["digits"], F.lit(0).cast("long"), lambda sum_, d: sum_ * 8 + _turned(frame, d)))

        return _let(_frame_at(face, at), packed)

    return _let(walk, text)


def hex_cell(lat: Column, lng: Column) -> Column:
    """H3 cell of a point in degrees, as lower-case hex text; null for null or non-finite points."""
    lat, lng = F.radians(lat.cast("double")), F.radians(lng.cast("double"))
    point = F.struct((F.cos(lat) * F.cos(lng)).alias("x"), (F.cos(lat) * F.sin(lng)).alias("y"), F.sin(lat).alias("z"))

    def on_face(p: Column) -> Column:
        nearest = F.array_max(F.transform(_numbers(range(20)), lambda f: F.struct(_dot(p, _plane(f, 0)).alias("near"), f.alias("face"))))

        def lattice(n: Column) -> Column:
            scale = STEPS / BASE_SPACING
            x, y = (_dot(p, _plane(n["face"], axis)) / n["near"] * scale for axis in (1, 2))
            return F.struct(n["face"].alias("face"), (x + y / math.sqrt(3)).alias("a"), (y * 2 / math.sqrt(3)).alias("b"))

        return _let(_let(nearest, lattice), rounded)

    def rounded(at: Column) -> Column:
        return _let(_nearest_corner(at["a"], at["b"]), lambda c: _cell_at(at["face"], c["a"], c["b"]))

    finite = F.abs(lat) + F.abs(lng) < float("inf")  # NaN counts as greater
    return F.when(finite, _let(point, on_face))


def with_hex_cell(points: DataFrame, lat: str = "lat", lng: str = "lng", name: str = "h3_cell") -> DataFrame:
    """`points` with the same cell as `hex_cell` gives, as column `name`.

    Every step is a column of its own, which Spark compiles; on whole tables that is many times faster than
    one nested expression. One-row generators cut the compiled code into methods short enough for the Java
    machine to translate, and keep filters on the cell above its computation.
    """
    kept = [F.col(f"`{c}`") for c in points.columns if c != name]
    at = {n: F.col(f"_cell_{n}") for n in "x y z near dots face u v corner a b digit first frame".split()}

    def step(df: DataFrame, **values: Column) -> DataFrame:
        return df.withColumns({f"_cell_{n}": value for n, value in values.items()})

    def only(df: DataFrame, *values: Column) -> DataFrame:
        return df.select(*kept, F.inline(F.array(F.struct(*values))))

    y, x = F.radians(F.col(f"`{lat}`").cast("double")), F.radians(F.col(f"`{lng}`").cast("double"))
    df = step(points, x=F.cos(y) * F.cos(x), y=F.cos(y) * F.sin(x), z=F.sin(y))
    df = step(df, dots=F.array(*(_dot(at, [F.lit(float(v)) for v in PLANES[face][0]]) for face in reversed(range(20)))))
    df = step(df, near=F.array_max(at["dots"]))
    df = step(df, face=(20 - F.array_position(at["dots"], at["near"])).cast("int"))
    u, v = (_dot(at, _plane(at["face"], axis)) / at["near"] * (STEPS / BASE_SPACING) for axis in (1, 2))
    df = only(df, u.alias("_cell_u"), v.alias("_cell_v"), at["face"])
    df = step(df, u=at["u"] + at["v"] / math.sqrt(3), v=at["v"] * 2 / math.sqrt(3))
    df = step(df, corner=_nearest_corner(at["u"], at["v"]))
    df = step(df, a=at["corner"]["a"], b=at["corner"]["b"], first=F.lit(0))
    digits = []
    for level in range(RESOLUTION, 0, -1):
        digits.insert(0, F.col(f"_cell_digit{level}"))
        df = step(df, **{f"digit{level}": _digit_at(at, F.lit(level))})
        a, b = _coarser(at, F.lit(level), digits[0])
        df = step(df, a=a, b=b, first=F.when(digits[0] > 0, digits[0]).otherwise(at["first"]))
        if level % 2:
            df = only(df, at["a"], at["b"], at["first"], at["face"], *digits)
    df = step(df, frame=_frame_at(at["face"], at))
    path = F.lit(0).cast("long")
    for digit in digits:
        path = path * 8 + _turned(at["frame"], digit)
    finite = F.abs(F.col(f"`{lat}`").cast("double")) + F.abs(F.col(f"`{lng}`").cast("double")) < float("inf")
    cell = F.when(finite, _id_text(at["frame"], path))
    return only(df, cell.alias(name))


def _homes() -> str:
    """By base cell * 8 + first digit: the faces that show that part of the base cell, where, and turned how."""
    shown: list[list[int]] = [[] for _ in range(128 * 8)]
    for (face, a, b, digit), (cell, turn) in FRAMES.items():
        place = ((face * 5 + a + 2) * 5 + b + 2) * 6
        if digit:
            shown[cell * 8 + TURNED[turn][digit]].append(place + turn)
        else:
            shown[cell * 8].append(place + FRAMES.get((face, a, b, AROUND[0]), (cell, 0))[1])
    return ";".join(",".join(map(str, places)) for places in shown)


HOMES = _homes()


def _faces_of(base: Column, first: Column) -> Column:
    return F.split(F.split(F.lit(HOMES), ";")[base * 8 + first], ",").cast("array<int>")


def _times(a: Column, b: Column, c: Column | int, d: Column | int) -> tuple[Column, Column]:
    """(a + b*w) * (c + d*w)"""
    return a * c - b * d, a * d + b * c - b * d


def _locate(faces: Column, a: Column, b: Column) -> Column:
    """The face on which a point lies, and its place there, in thirds of a lattice step.

    (a, b) leads there from the centre of the base cell, in the directions of the id's digits. Of the
    faces that show this part of the base cell, the point lies on the one whose centre is nearest; on an edge, the home face.
    """
    back = [DIGIT_STEPS[AROUND[-turn % 6]] for turn in range(6)]

    def on(place: Column) -> Column:
        turn, spot = place % 6, F.floor(place / 6).cast("int")
        x, y = _times(a, b, *(_numbers(step[n] for step in back)[turn] for n in (0, 1)))
        x += (F.floor(spot / 5) % 5 - 2) * (3 * STEPS)
        y += (spot % 5 - 2) * (3 * STEPS)
        ends = F.struct(x.alias("a"), y.alias("b"))
        face = F.floor(spot / 25).cast("int")
        return _let(ends, lambda e: F.struct((e["a"] * e["a"] - e["a"] * e["b"] + e["b"] * e["b"]).alias("far"), turn.alias("turn"), face.alias("face"), e["a"].alias("a"), e["b"].alias("b")))

    return F.array_min(F.transform(faces, on))


def _degrees(at: Column) -> Column:
    """struct(lat, lng) of a located point."""
    scale = BASE_SPACING / (3 * STEPS)
    x, y = (at["a"] - at["b"] / 2) * scale, at["b"] * (math.sqrt(0.75) * scale)
    planes = zip("xyz", *(_plane(at["face"], n) for n in range(3)))
    vector = F.struct(*((centre + x * first + y * second).alias(name) for name, centre, first, second in planes))
    return _let(vector, lambda v: F.struct(F.degrees(F.atan2(v["z"], F.hypot(v["x"], v["y"]))).alias("lat"), F.degrees(F.atan2(v["y"], v["x"])).alias("lng")))


def _child(at: Column, level: Column, digit: Column) -> Column:
    """Moves to the next finer lattice and adds the digit's step; undoes `_parent`."""
    a, b = _times(at["a"], at["b"], _even(level, 3, 2), _even(level, 1, -1))
    return F.struct((a + _step(digit, 0)).alias("a"), (b + _step(digit, 1)).alias("b"))


def _read(cell: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of struct(a, b, base, first, sides): the way from the base cell's centre in lattice steps,
    and the directions of the cell's sides, each with the first digit that tells the faces there.

    Null for anything but the id of a cell at this resolution.
    """
    number = F.conv(cell, 16, 10).cast("long")
    digits = F.array(*(F.shiftright(number, 3 * (15 - level)).bitwiseAND(7).cast("int") for level in range(1, RESOLUTION + 1)))
    parts = F.struct(F.shiftright(number, 45).bitwiseAND(127).cast("int").alias("base"), digits.alias("digits"))

    def walk(id_: Column) -> Column:
        centre = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
        at = F.aggregate(_numbers(range(1, RESOLUTION + 1)), centre, lambda p, level: _child(p, level, id_["digits"][level - 1]))
        first = F.coalesce(F.get(F.filter(id_["digits"], lambda d: d > 0), F.lit(0)), F.lit(0))
        return _let(F.struct(at.alias("at"), first.alias("first")), lambda w: sides(id_, w))

    def sides(id_: Column, w: Column) -> Column:
        five = F.array(*(F.struct(F.lit(AROUND.index(d)).alias("side"), F.lit(d).alias("first")) for d in (6, 2, 3, 5, 4)))
        six = F.array(*(F.struct(F.lit(n).alias("side"), w["first"].alias("first")) for n in range(6)))
        pentagon = (w["first"] == 0) & id_["base"].isin(*PENTAGONS)
        known = F.struct(w["at"]["a"].alias("a"), w["at"]["b"].alias("b"), id_["base"].alias("base"), w["first"].alias("first"), F.when(pentagon, five).otherwise(six).alias("sides"))
        return F.when(F.split(F.lit(HOMES), ";")[id_["base"] * 8 + w["first"]] != "", _let(known, body))

    written = cell.rlike("^86[0-9a-f]{6}[7f]f{6}$")
    return F.when(written, _let(parts, lambda id_: F.when(F.array_max(id_["digits"]) < 7, walk(id_))))


def hex_geometry_struct(cell: Column) -> Column:
    """struct(center_lat, center_lng, boundary) of a cell; null for anything but a cell id.

    The boundary lists the corners counter-clockwise: six, or five for the twelve pentagons.
    """
    corners = [_times(2, 1, *DIGIT_STEPS[AROUND[n - 1]]) for n in range(6)]  # the one before each side

    def shape(c: Column) -> Column:
        def corner(side: Column) -> Column:
            a, b = (3 * c["ab"[n]] + _numbers(at[n] for at in corners)[side["side"]] for n in (0, 1))
            return _degrees(_locate(_faces_of(c["base"], side["first"]), a, b))

        def around(centre: Column) -> Column:
            # the first corner is the one after the first axis of the face
            begin = F.when(F.size(c["sides"]) == 6, (centre["turn"] + 1) % 6).otherwise(0)
            ordered = F.concat(F.slice(c["sides"], begin + 1, 6), F.slice(c["sides"], F.lit(1), begin))
            return _let(_degrees(centre), lambda p: F.struct(p["lat"].alias("center_lat"), p["lng"].alias("center_lng"), F.transform(ordered, corner).alias("boundary")))

        return _let(_locate(_faces_of(c["base"], c["first"]), 3 * c["a"], 3 * c["b"]), around)

    return _read(cell, shape)


def hex_neighbor_centers(cell: Column) -> Column:
    """Centres (lat, lng) of the cells that share an edge with the cell; null for anything but a cell id."""

    def beside(c: Column) -> Column:
        def across(side: Column) -> Column:
            a, b = (3 * (c["ab"[n]] + _numbers(DIGIT_STEPS[d][n] for d in AROUND)[side["side"]]) for n in (0, 1))
            return _degrees(_locate(_faces_of(c["base"], side["first"]), a, b))

        return F.transform(c["sides"], across)

    return _read(cell, beside)
