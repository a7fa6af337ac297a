"""Entry point for ``spark-submit``. Takes the same arguments as ``python -m yearbook``."""

import runpy

runpy.run_module("yearbook", run_name="__main__")
