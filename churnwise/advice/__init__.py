"""Retention advice: prompt building and enrichment through a caller-supplied text function.

Nothing is sent anywhere unless the caller passes a function from prompt
text to reply text; prompts carry customer figures, so the choice of service
stays with the caller.
"""
