"""Batch implementations of the service's twelve routines, equivalent to running the calls serially in `seq` order.

Routines that share tables form a family, with one module per family. Each family first resolves every call's outcome
and writes it to the outcome log, then derives its table changes from that log. Families are independent of each other.
"""
