"""Preparing training text at scale: deduplication, decontamination, language
and toxicity scores, secret scans, chat rendering, packing and token files.

Each module holds one operator as DataFrame -> DataFrame functions; ``queries``
applies them to stored tables. Nothing outside this subpackage imports it.
"""
