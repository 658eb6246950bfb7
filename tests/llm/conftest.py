"""The corpus tests share the session of the other tests and import their own helpers."""

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
