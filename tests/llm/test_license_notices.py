"""License notices by identifier and permission text, and what looks like one but isn't."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logbeam.llm import licenses

#: Text and the labels that it must get.
NOTICES = {
    "// SPDX-License-Identifier: MIT": "mit",
    "SPDX-License-Identifier: MPL-2.0": "mpl-2",
    "# SPDX-License-Identifier: ISC": "isc",
    "SPDX-License-Identifier: Zlib": "zlib",
    "SPDX-License-Identifier: EPL-2.0": "epl-2",
    "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2",
    "SPDX-License-Identifier: Apache-2.0": "apache-2",
    "This package is licensed under MIT.": "mit",
    "Licensed under the Apache License.": "apache",
    "Licensed under the Apache License, Version 2.0": "apache-2",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the": "mit",
    "* Redistributions of source code must retain the above copyright\n * notice, this list": "bsd",
    "GNU Library General Public License version 2": "lgpl-2",
    "under the Library General Public License, version 2": "lgpl-2",
    "we run Apache 2 servers mit einem Proxy": "",
    "isc and zlib are installed": "",
}


@pytest.fixture(scope="module")
def found(spark):
    texts = spark.createDataFrame([(t,) for t in NOTICES], "text string")
    scanned = licenses.scan_licenses(texts).select("text", licenses.label_list(F.col("notices")).alias("labels"))
    return {r["text"]: r["labels"] for r in scanned.collect()}


@pytest.mark.parametrize("text", NOTICES)
def test_notices_get_their_labels(found, text):
    assert found[text] == NOTICES[text]
