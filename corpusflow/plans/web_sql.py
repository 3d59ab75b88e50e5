"""DuckDB reference SQL that computes the expected results of the ``web`` queries."""

SEARCH_REQUEST_BODIES = """
SELECT request_id, concat(
  '{', '"query":' || to_json(search_query) || ',',
  '"auto_parameters":', coalesce(auto_parameters, false),
  ',"topic":', to_json(coalesce(topic, 'general')),
  ',"search_depth":', to_json(coalesce(search_depth, 'basic')),
  ',"chunks_per_source":', coalesce(chunks_per_source, 3),
  ',"max_results":', coalesce(max_results, 5),
  ',"include_answer":', coalesce(include_answer, false),
  ',"include_raw_content":', coalesce(include_raw_content, false),
  ',"include_images":', coalesce(include_images, false),
  ',"include_image_descriptions":', coalesce(include_image_descriptions, false),
  ',"include_favicon":', coalesce(include_favicon, false), '}') AS body
FROM search_requests WHERE tool = 'search'
"""

EXTRACT_REQUEST_BODIES = """
SELECT request_id, concat(
  '{"urls":', to_json(subject), ',"query":' || to_json(query),
  ',"chunks_per_source":', coalesce(chunks_per_source, 3),
  ',"extract_depth":', to_json(coalesce(extract_depth, 'basic')),
  ',"include_images":', coalesce(include_images, false),
  ',"include_favicon":', coalesce(include_favicon, false),
  ',"format":', to_json(coalesce(format, 'markdown')), ',"timeout":' || to_json(timeout),
  ',"include_usage":', coalesce(include_usage, false), '}') AS body
FROM lookup_requests WHERE tool = 'extract'
"""
