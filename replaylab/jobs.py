"""Named jobs: every job of the library, keyed by name, as ``job(spark, tables_dir, **params)``."""

from __future__ import annotations

from replaylab.plans import catalog, digest, habits, ingest, names, similarity, sql_functions, streams, upkeep, warehouse, weekly

JOBS = {
    # Weekly reports, overall and per listener.
    "plays_in_window": weekly.plays_in_window,
    "hours_listened": weekly.hours_listened,
    "top_songs_by_minutes": weekly.top_songs_by_minutes,
    "top_songs_by_plays": weekly.top_songs_by_plays,
    "top_artists": weekly.top_artists,
    "top_albums": weekly.top_albums,
    "top_albums_with_art": weekly.top_albums_with_art,
    "top_decades": weekly.top_decades,
    "top_danceable": weekly.top_danceable,
    "top_danceable_with_art": weekly.top_danceable_with_art,
    "top_loudness": weekly.top_loudness,
    "top_valence": weekly.top_valence,
    "track_decades": weekly.track_decades,
    "listener_hours_listened": weekly.listener_hours_listened,
    "listener_top_songs_by_minutes": weekly.listener_top_songs_by_minutes,
    "listener_top_songs_by_plays": weekly.listener_top_songs_by_plays,
    "listener_top_artists": weekly.listener_top_artists,
    "listener_top_albums": weekly.listener_top_albums,
    "listener_top_albums_with_art": weekly.listener_top_albums_with_art,
    "listener_top_decades": weekly.listener_top_decades,
    "listener_top_danceable": weekly.listener_top_danceable,
    "listener_top_danceable_with_art": weekly.listener_top_danceable_with_art,
    "listener_top_loudness": weekly.listener_top_loudness,
    "listener_top_valence": weekly.listener_top_valence,
    # Digest, renderings and backfills.
    "weekly_digest": digest.weekly_digest,
    "weekly_digest_html": digest.weekly_digest_html,
    "weekly_social_posts": digest.weekly_social_posts,
    "weekly_listening_history": digest.weekly_listening_history,
    "weekly_top_songs_history": digest.weekly_top_songs_history,
    "report_sql_functions": sql_functions.report_sql_functions,
    # Landed polls and loads.
    "poll_items": ingest.poll_items,
    "poll_plays": ingest.poll_plays,
    "poll_albums": ingest.poll_albums,
    "poll_artists": ingest.poll_artists,
    "audio_feature_rows": ingest.audio_feature_rows,
    "conformed_audio_features": ingest.conformed_audio_features,
    "enriched_poll_items": ingest.enriched_poll_items,
    "unrepeated_poll_songs": ingest.unrepeated_poll_songs,
    "new_plays": ingest.new_plays,
    "new_albums": ingest.new_albums,
    "new_artists": ingest.new_artists,
    "load_audio_features_batch": ingest.load_audio_features_batch,
    "ingest_polls_batch": ingest.ingest_polls_batch,
    "ingest_polls_stream": streams.ingest_polls_stream,
    "daily_listening_stream": streams.daily_listening_stream,
    # Warehouse checks and exports.
    "warehouse_key_violations": warehouse.warehouse_key_violations,
    "orphan_play_references": warehouse.orphan_play_references,
    "last_n_plays": warehouse.last_n_plays,
    "play_features": warehouse.play_features,
    "export_play_features_csv": warehouse.export_play_features_csv,
    "export_recent_audio_csv": warehouse.export_recent_audio_csv,
    "warehouse_jdbc_export": warehouse.warehouse_jdbc_export,
    "jdbc_table_scan": warehouse.jdbc_table_scan,
    # Catalogue and content features.
    "parsed_genre_lists": catalog.parsed_genre_lists,
    "parsed_artist_lists": catalog.parsed_artist_lists,
    "unparsed_artist_rows": catalog.unparsed_artist_rows,
    "sorted_catalog": catalog.sorted_catalog,
    "catalog_track_artists": catalog.catalog_track_artists,
    "track_artist_genres": catalog.track_artist_genres,
    "track_genres": catalog.track_genres,
    "catalog_with_genres": catalog.catalog_with_genres,
    "popularity_summary": catalog.popularity_summary,
    "popularity_quartiles_approx": catalog.popularity_quartiles_approx,
    "popularity_by_release_year": catalog.popularity_by_release_year,
    "lookup_catalog_track": catalog.lookup_catalog_track,
    "genre_tfidf": catalog.genre_tfidf,
    "release_year_one_hot": catalog.release_year_one_hot,
    "scaled_audio_measures": catalog.scaled_audio_measures,
    "catalog_feature_set": catalog.catalog_feature_set,
    "similar_catalog_tracks": similarity.similar_catalog_tracks,
    "listener_recommendations": similarity.listener_recommendations,
    # Upkeep and trends.
    "weekly_refresh": digest.weekly_refresh,
    "weekly_album_art_history": digest.weekly_album_art_history,
    "decade_trend_view": sql_functions.decade_trend_view,
    "repaired_plays": upkeep.repaired_plays,
    "poll_coverage": upkeep.poll_coverage,
    "audio_request_backlog": upkeep.audio_request_backlog,
    "listener_genre_profile": upkeep.listener_genre_profile,
    "listener_audio_trend": upkeep.listener_audio_trend,
    # Habits, and names that change.
    "daily_play_totals": habits.daily_play_totals,
    "listening_sessions": habits.listening_sessions,
    "songs_played_next": habits.songs_played_next,
    "stale_dimension_names": names.stale_dimension_names,
    "dimension_name_history": names.dimension_name_history,
    "plays_with_names_then": names.plays_with_names_then,
}
