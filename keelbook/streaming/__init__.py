"""Structured Streaming jobs that incrementally maintain output tables.

Business rows can arrive months late, so none of these streams uses a watermark: no row is ever
dropped, and the final table does not depend on arrival order, batch boundaries or restarts.
"""
