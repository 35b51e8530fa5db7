"""Writers that deliver job results: files, reports, tables and outboxes.

Every writer is safe to repeat: it either writes a new folder of its own, or
replaces exactly the partition that belongs to the run.
"""
