"""Jobs that read source files, run an analysis and write the results. Each is a ``python -m dockscout`` subcommand.

A job writes to named subdirectories of ``out`` and overwrites only those on a rerun. It returns a summary report.
"""

Report = dict[str, object]
