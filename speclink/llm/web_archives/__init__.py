"""Read and write WACZ packages: ZIP files with WARC files in ``archive/`` and CDXJ indexes in ``indexes/``.

``reader`` locates records using ``zip_directory`` and the indexes, then reads only their byte ranges.
``writer`` creates packages from a DataFrame of pages.
"""
