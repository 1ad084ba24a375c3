"""Operators that turn a large text corpus into training data.

Every operator takes DataFrames and returns a DataFrame. ``marketlens.llm.jobs``
applies each of them to whole tables; nothing else in the library needs this
package.
"""
