from civic_analytics.llm import licenses

# The texts around the notices, also the damaged ones, are made up for the test.
MIT = licenses.SENTENCES["mit-grant"] + "\n\n" + licenses.SENTENCES["mit-notice"] + "\n\n" + licenses.SENTENCES["as-is"]
BSD = "\n".join([licenses.SENTENCES["bsd-grant"] + "\n", "1. " + licenses.SENTENCES["bsd-source"], "2. " + licenses.SENTENCES["bsd-binary"]])


def test_licences_follow_the_order_of_their_sentences(spark):
    cases = [
        ("Some text.\nReleased under the MIT License.", ["MIT"]),
        ("no stop before the notice\nReleased under the MIT License.", ["MIT"]),
        ("Good### text.*** Licensed### under%%% CC BY-NC 4.0.*** More", ["CC-BY-NC-4.0"]),
        ("Copyright 2020 Somebody\n\n" + MIT.replace(" of ", "\n  of "), ["MIT"]),
        (licenses.SENTENCES["as-is"] + "\n\n" + licenses.SENTENCES["mit-notice"], []),
        (BSD, ["BSD-2-Clause"]),
        (BSD + "\n3. " + licenses.SENTENCES["bsd-endorse"], ["BSD-3-Clause"]),
        (BSD + "\nAll rights reserved.\nThis work is licensed under the GNU General Public License, version 3.", ["BSD-2-Clause", "GPL-3.0"]),
        ("He said that it was released under the MIT License. Or not", []),
        ("words " * 50_000 + ". Released under the MIT License.", ["MIT"]),
        ("", []),
        (None, []),
        ("All rights reserved.", []),
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, (t, _) in enumerate(cases)] + [(0, cases[0][0], "x")], "doc_id long, text string, sentences string")
    found = licenses.recognised(docs).collect()
    assert len(found) == len(cases) + 1
    assert {r["doc_id"]: r["licenses"] for r in found} == {i: names for i, (_, names) in enumerate(cases)}
    assert licenses.recognised(docs.limit(0)).count() == 0


def test_full_texts_on_one_line_and_in_comments(spark):
    mit = ["MIT License", "Copyright (c) 2020 Somebody", *MIT.split("\n\n")]
    bsd = ["Copyright (c) 2020 Somebody", *BSD.replace("\n\n", "\n").split("\n")]
    gpl = ["Copyright (c) 2020 Somebody.", licenses.SENTENCES["gpl-redistribute"]]
    joined = [" ".join, "\n".join, lambda parts: "/*\n * " + "\n *\n * ".join(p.replace(", ", ",\n * ") for p in parts) + "\n */", lambda parts: "# " + "\n#\n# ".join(parts)]
    cases = [(join(parts), name) for join in joined for parts, name in ((mit, "MIT"), (bsd, "BSD-2-Clause"), (gpl, "GPL-3.0-or-later"))]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    assert {r["doc_id"]: r["licenses"] for r in licenses.recognised(docs).collect()} == {i: [name] for i, (_, name) in enumerate(cases)}


def test_tags_titles_and_notices_that_name_a_licence(spark):
    cases = [
        ("Distributed under the MIT license.", ["MIT"]),
        ("# Thing\n\n## License\n\nThis project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.", ["MIT"]),
        ("The code is available under the terms of the Apache License 2.0.", ["Apache-2.0"]),
        ("// SPDX-License-Identifier: MIT\n#include <stdio.h>", ["MIT"]),
        ("/* SPDX-License-Identifier: GPL-2.0+ */\nint x;", ["GPL-2.0-or-later"]),
        ("# SPDX-License-Identifier: (Apache-2.0 OR GPL-3.0-only)\nimport os", ["Apache-2.0", "GPL-3.0"]),
        ("SPDX-License-Identifier: Own-1.0", []),
        ("MIT License\n\nCopyright (c) 2020 Somebody", ["MIT"]),
        ("We met under the MIT dome. MIT. See the LICENSE.", []),
        ("This work falls under the MIT License of old.", []),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    assert {r["doc_id"]: r["licenses"] for r in licenses.recognised(docs).collect()} == {i: names for i, (_, names) in enumerate(cases)}


def test_whole_licence_texts_with_their_closing_notices(spark):
    # shortened to the sentences that tell the licences apart, with the line breaks of the published texts
    wrap = lambda name: licenses.SENTENCES[name].replace(", ", ",\n ")
    gpl3 = "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n\n Preamble\n\n  " + wrap("gpl3-preamble") + "\n\n How to Apply\n\n" + wrap("gpl-redistribute")
    gpl2 = "Preamble\n\n  The licenses for most software are different.  " + wrap("gpl2-preamble") + "\n\n" + wrap("gpl2-redistribute")
    apache = "Apache License\nVersion 2.0, January 2004\n\n2. Grant of Copyright License. " + wrap("apache-copyright-grant") + "\n\n" + wrap("apache-notice")
    mpl = "2.1. Grants\n\n" + wrap("mpl-grant") + "\n\n(a) under rights\n\n  " + licenses.SENTENCES["mpl-notice"] + " 2.0."
    cases = {0: (gpl3, "GPL-3.0"), 1: (gpl2, "GPL-2.0"), 2: (apache, "Apache-2.0"), 3: (mpl, "MPL-2.0"), 4: (wrap("agpl-preamble"), "AGPL-3.0"), 5: (wrap("lgpl3-preamble"), "LGPL-3.0")}
    docs = spark.createDataFrame([(i, text) for i, (text, _) in cases.items()], "doc_id long, text string")
    assert {r["doc_id"]: r["licenses"] for r in licenses.recognised(docs).collect()} == {i: [name] for i, (_, name) in cases.items()}
