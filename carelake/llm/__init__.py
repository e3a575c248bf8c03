"""Operators that prepare a large text corpus for language-model training.

Each module holds one operator over a documents table; ``jobs`` has one
runnable report per operator.  The rest of the library does not import this
package.
"""
