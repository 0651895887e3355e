"""Jobs: each reads tables from a folder, runs operators and returns a DataFrame.

A job that must write (archives, captures, serving tables) writes under the
folder it is given, or, if none, a fresh folder in the shared checkpoint folder.
"""
