"""End-to-end jobs over graph text files.

Each job reads a vertex file and an edge file from a line table (file,
line_no, line) with fixed line formats, skipping empty and comment lines and
failing without output on a malformed line, builds the graph, runs its
operators and returns its result table.  Given an output folder, it also
writes the result table and its report lines there; results are written
before reports, and a failed read leaves nothing behind.
"""
