"""Display names of a printed checklist, worked out by hand."""

from sylvan.operators import outline as outline_module
from sylvan.operators.outline import abbreviate_genus


def test_genus_is_shortened_where_the_reader_has_just_seen_it(spark):
    rows = [  # list, seq, role, depth, genus, name, what is shown
        (1, 1, "accepted", 0, None, "<i>Quercus</i> L.", "<i>Quercus</i> L."),
        (1, 2, "accepted", 1, "Quercus", "<i>Quercus alba</i> L.", "<i>Q. alba</i> L."),
        (1, 3, "synonym", 1, "Quercus", "<i>Quercus nivea</i>", "<i>Q. nivea</i>"),
        (1, 4, "synonym", 1, "Ilex", "<i>Ilex alba</i>", "<i>Ilex alba</i>"),
        (1, 5, "synonym", 1, "Ilex", "<i>Ilex nivea</i>", "<i>I. nivea</i>"),
        (1, 6, "synonym", 0, "Ilex", "<i>Ilex rubra</i>", "<i>Ilex rubra</i>"),  # a step up forgets the genus
        (2, 1, "synonym", 0, "Ilex", "<i>Ilex rubra</i>", "<i>Ilex rubra</i>"),  # so does another list
    ]
    outline = spark.createDataFrame(
        [(source, seq, f"n{seq}", role, depth, (genus, name)) for source, seq, role, depth, genus, name, _ in rows],
        "source_id long, seq long, catalogue_id string, role string, depth int, "
        "doc struct<genus_string_s: string, full_name_string_html_s: string>",
    )
    shown = {(r.source_id, r.seq): r.display_name for r in abbreviate_genus(outline).collect()}
    assert shown == {(source, seq): display for source, seq, *_, display in rows}


def test_neighbours_are_found_across_the_borders_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(outline_module, "BLOCK", 2)
    rows = [(1, seq, f"n{seq}", "synonym", 1, ("Ilex", f"Ilex a{seq}")) for seq in range(1, 8)]
    outline = spark.createDataFrame(
        rows, "source_id long, seq long, catalogue_id string, role string, depth int, "
        "doc struct<genus_string_s: string, full_name_string_html_s: string>",
    )
    shown = [r.display_name for r in abbreviate_genus(outline).orderBy("seq").collect()]
    assert shown == ["Ilex a1", *(f"I. a{seq}" for seq in range(2, 8))]
