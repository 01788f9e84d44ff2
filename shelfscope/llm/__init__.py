"""Training-data preparation: operators over documents and web pages for language-model corpora.

Each module holds one operator with a general interface and, at its end, the
query that applies it to a folder of tables. Texts are split into words at
ASCII white space only, so that positions and counts mean the same in every
module.
"""
