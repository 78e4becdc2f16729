"""Precomputed digests of licenses that are too long to include in full.

`licenses.catalog_digests` generates these rows from the published texts. Regenerate them whenever the
canonical form changes.
"""

DIGEST_SCHEMA = "license string, digest string, n_chars int"

# SPDX identifier, SHA-256 and length of the canonical form. Each license has one row per distinct variant: with
# and without the appendix after its terms, and with the published line breaks or one line per paragraph.
LONG_LICENSE_DIGESTS = [
    (
        "Apache-2.0",
        "45932509c4efb0a0d123e788b6190fb88cd4f828cd0f04d11e70243e8ada3166",
        8251,
    ),
    (
        "Apache-2.0",
        "65cdf8cb425cd3033bc094dadcd7de0eebdbc1228b49289580c6bfc0411e0f75",
        7415,
    ),
    (
        "Artistic-1.0-Perl",
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
        4832,
    ),
    (
        "CC0-1.0",
        "3f9ef3dc2b126f1deab15deef5653df09f5d6642121f23795e9dc8903cb9c57c",
        5600,
    ),
    (
        "GFDL-1.2-only",
        "1a6fc6bb3844d52e7795e3bf7202a687bed12d3051aa7f33e91b09b8bb1faa9b",
        16244,
    ),
    (
        "GFDL-1.2-only",
        "e9680a24584c8685f3bcfd2a368d4fe4d6fee013ae3d2bf8d09fa718700c4064",
        15813,
    ),
    (
        "GFDL-1.3-only",
        "3c393542a1ac584f2ba32d9bf432ca444d99cf710c07da0b12517928b79389e2",
        18259,
    ),
    (
        "GFDL-1.3-only",
        "e4a0e896df55ad86aabee0be343595b608b1c1f85965cc41815e2adadeda6250",
        17860,
    ),
    (
        "GPL-1.0-only",
        "4a890d850c7ce0c7771eac46ba5c244a167138a88da9d29f99239f251b9425b2",
        9658,
    ),
    (
        "GPL-1.0-only",
        "7c984929e7bb5468c069b3b7d7cd5cef6ab3fae1eab37cc370cc6d156c5b8c13",
        9643,
    ),
    (
        "GPL-1.0-only",
        "983e552ac10ae967208c640a58d4a9bb1b771498ceb3b90e2c47b89a8ba75669",
        7748,
    ),
    (
        "GPL-1.0-only",
        "e8079c0774c3ed81c29f4ce1787d1ad5dcdebec0f600a271fa96c17cbc562517",
        7707,
    ),
    (
        "GPL-2.0-only",
        "52f5713b61344b257b4ac09849c08703fdc6a9ff151656c9db71e63e531fb38d",
        14099,
    ),
    (
        "GPL-2.0-only",
        "627282debeccf74e7b8f13d1d164fd3b94b806135406fce2170b308e87327751",
        13982,
    ),
    (
        "GPL-2.0-only",
        "02ba2c2f254aaf713c1199285f3b7992314905e7d9e51c0cebe2d60fabf60926",
        11950,
    ),
    (
        "GPL-2.0-only",
        "775c834a2ff139a57d843268d4f3f31e4315a7598b38e2a05614e849a4051313",
        11807,
    ),
    (
        "GPL-3.0-only",
        "8118eabf8b4e1ba9ffc5a9403f8262d8dc0a71622d439fdfbb7575616638eaaf",
        27655,
    ),
    (
        "GPL-3.0-only",
        "89b33ed73c57a81803432ade9f198473aa88fa20deafd825758caed19310a8a0",
        27585,
    ),
    (
        "GPL-3.0-only",
        "8bbb184fe38cae9e226ec7c24b841f152ef471e21384cac495137940ab141723",
        25664,
    ),
    (
        "GPL-3.0-only",
        "e490106f76080dd4c793c159f8f3b726b265da566be2a9dc7241cb8e912a464e",
        25568,
    ),
    (
        "LGPL-2.0-only",
        "66c622baf35131237e350c8056cef4dd7e325bfc7065d01ae459132d3e891912",
        19862,
    ),
    (
        "LGPL-2.0-only",
        "18aac971dae396511f9ad42e166cd4b9304f92fdcec20fa0eae174992e5c316c",
        19744,
    ),
    (
        "LGPL-2.0-only",
        "3a01433785db2b54def189b2ff31d0814cd0e468732f54a8452e0524a4c93f0f",
        18351,
    ),
    (
        "LGPL-2.0-only",
        "850dbc7ed7e8357d7b478421315c2e65ed3252189181db2babf1666251bdd7f8",
        18207,
    ),
    (
        "LGPL-2.1-only",
        "92ee6f1e83b1f5e844eb9ec59e4b99ab890cb84fd27f606583aae1eca1eafb30",
        20747,
    ),
    (
        "LGPL-2.1-only",
        "50f3e01ee6b60e88af0062a814111a667767f3fa40bafe932e0c67d3f1809759",
        20629,
    ),
    (
        "LGPL-2.1-only",
        "a864aa225282ed7206f31f61cb6e89df47d564b4253fc697589711e63c1d2e65",
        19238,
    ),
    (
        "LGPL-2.1-only",
        "69e2174073fd3b2bb976d4a13e582c2af06e63cb7f8cf20a3037d8f02ef89477",
        19094,
    ),
    (
        "LGPL-3.0-only",
        "c5827aee274a62149a79a22556f6bc4ef548bb510b8012aa1af0367cf43ab513",
        5826,
    ),
    (
        "LGPL-3.0-only",
        "dffba807f69cc755d4549435e9a13716221a6d0cbf88e89803a08de0675f48e8",
        5728,
    ),
    (
        "MPL-1.1",
        "3a8847bd1ebd3e40b0823d7410ecfc083f97cb96cde1cd4e8adef01e78e7ad7d",
        18637,
    ),
    (
        "MPL-1.1",
        "cf78921db1f534325c7ec0aa1922ae0712344b0f36501b4af002871cbdd1fd9b",
        18633,
    ),
    (
        "MPL-2.0",
        "b126c78b3ded0d01c2c360070e52c8a2da0267e4b1f67493bba8ca5c5ee1a4c7",
        11837,
    ),
]
