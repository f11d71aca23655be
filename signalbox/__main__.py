from signalbox.cli import main

raise SystemExit(main())
